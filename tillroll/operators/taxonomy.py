"""Infer product categories from free-text names, without a predefined vocabulary.

Names usually end with the product type: colours, materials and motifs precede it, and only sizes and pack
notes follow it. Tokens that often end a name are therefore treated as product types, and the first one in a
name is its category. A token that nearly always precedes the type forms a compound with it, as in EGG CUP.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    trim,
    upper,
    when,
)

from tillroll.functions.aggregates import most_frequent
from tillroll.sources.scratch import stage

UNCATEGORISED = "OTHER"

# A remark such as "damaged" appears on many stock codes, but is the most frequent name for less than this share.
_REMARK_THRESHOLD = 0.25

_ACCENTED_CHARS = "".join(
    chr(code) for code in range(0xC0, 0x180) if unicodedata.decomposition(chr(code))
)
_UNACCENTED_CHARS = "".join(
    unicodedata.normalize("NFKD", letter)[0] for letter in _ACCENTED_CHARS
)


def normalize_description(description: Column) -> Column:
    """Normalize a description to uppercase, single-spaced words without accents, digits or symbols."""
    unaccented = regexp_replace(
        translate(upper(description), _ACCENTED_CHARS, _UNACCENTED_CHARS), r"\p{M}+", ""
    )
    return trim(regexp_replace(unaccented, r"\P{L}+", " "))


def _get_product_names(lines: DataFrame) -> DataFrame:
    """Return each stock code's most frequent normalized ``name``, or null if it is missing or a remark."""
    name = nullif(normalize_description(col("description")), lit("")).alias("name")
    description_counts = lines.groupBy("stock_code", "description").count()
    name_counts = stage(
        description_counts.groupBy("stock_code", name).agg(
            F.sum("count").alias("lines")
        )
    )
    top_names = name_counts.groupBy("stock_code").agg(
        most_frequent("name", "lines")["value"].alias("name")
    )
    valid_names = (
        name_counts.groupBy("name")
        .agg(count("*").alias("seen_on"))
        .join(top_names.groupBy("name").agg(count("*").alias("usual_for")), "name")
        .filter(col("usual_for") >= _REMARK_THRESHOLD * col("seen_on"))
    )
    name_if_valid = when(col("usual_for").isNotNull(), col("name"))
    return top_names.join(valid_names, "name", "left").select(
        "stock_code", name_if_valid.alias("name")
    )


def _tokenize_names(products: DataFrame) -> DataFrame:
    """Return each ``word`` with its position (``place``), previous word (``before``) and is-last flag (``closes``)."""
    words, position = col("words"), col("place")
    return (
        products.withColumn("words", split("name", " "))
        .select("stock_code", words, posexplode(words).alias("place", "word"))
        .withColumns(
            {
                "before": get(words, position - 1),
                "closes": (position == size(words) - 1).cast("int"),
            }
        )
        .drop("words")
    )


def _infer_product_types(
    tokens: DataFrame, min_count: int, min_suffix_ratio: float, min_bigram_ratio: float
) -> DataFrame:
    """Infer the product type (``kind``) of each stock code whose name contains a type token."""
    vocabulary = tokens.groupBy("word").agg(
        count("*").alias("uses"), avg("closes").alias("closing")
    )
    frequent_tokens = stage(vocabulary.filter(col("uses") >= min_count))
    compounds = (
        tokens.groupBy("before", "word")
        .count()
        .join(frequent_tokens.select(col("word").alias("before"), "uses"), "before")
        .filter(col("count") >= min_bigram_ratio * col("uses"))
        .select("before", "word", concat_ws(" ", "before", "word").alias("compound"))
    )
    return (
        tokens.join(
            frequent_tokens.filter(col("closing") >= min_suffix_ratio),
            "word",
            "left_semi",
        )
        .groupBy("stock_code")
        .agg(F.min(struct("place", "before", "word")).alias("head"))
        .select("stock_code", "head.*")
        .join(compounds, ["before", "word"], "left")
        .select("stock_code", coalesce("compound", "word").alias("kind"))
    )


def product_taxonomy(
    lines: DataFrame,
    min_products: int = 3,
    min_suffix_ratio: float = 0.25,
    min_bigram_ratio: float = 0.8,
) -> DataFrame:
    """Return one row per stock code with its normalized name, category and category size.

    A token is a product type if at least ``min_suffix_ratio`` of its occurrences end a name. It forms a compound
    with the previous token if the pair accounts for at least ``min_bigram_ratio`` of that token's occurrences.
    Categories with fewer than ``min_products`` products, and stock codes without a name, are assigned to OTHER.
    """
    products = stage(_get_product_names(lines))
    product_types = _infer_product_types(
        _tokenize_names(products), min_products, min_suffix_ratio, min_bigram_ratio
    )
    labelled = stage(
        products.join(product_types, "stock_code", "left").fillna(
            UNCATEGORISED, ["kind"]
        )
    )
    category = when(col("count") >= min_products, col("kind")).otherwise(UNCATEGORISED)
    categories = labelled.groupBy("kind").count().withColumn("category", category)
    category_sizes = categories.groupBy("category").agg(
        F.sum("count").alias("category_products")
    )
    return labelled.join(categories.join(category_sizes, "category"), "kind").select(
        "stock_code", col("name").alias("product_name"), "category", "category_products"
    )
