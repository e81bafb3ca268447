"""Batch jobs. Each takes a SparkSession and a source, and returns its main result.

The source is the input directory, or a ``Shop`` that also specifies precomputed sales or cleaning rules.
Jobs with additional outputs also take an ``out_dir`` for their tables and models. The ``run_*`` functions
implement the stages of those jobs; they take DataFrames so that larger jobs can reuse intermediate results.
"""

from tillroll.plans._inputs import Shop

__all__ = ["Shop"]
