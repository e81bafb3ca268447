"""Synthetic training data for the tagger when no annotations exist: fake PII inserted into text from the corpus.

Each name or personal number appears once with a context cue and is repeated without one, which trains the skip
edges. Capitalised words and numbers that never have a cue are inserted just as often as negative examples.
"""

import random
import re
from collections.abc import Sequence

from tillroll.llm.pii_patterns import Span

# Phrases that introduce a name or a personal number in English, German, French and Spanish.
NAME_CUES = (
    "Mr.",
    "Mr",
    "Mrs.",
    "Mrs",
    "Ms.",
    "Ms",
    "Dr.",
    "Dr",
    "Prof.",
    "Dear",
    "my name is",
    "Name:",
    "signed by",
    "Regards,",
    "Sincerely,",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
NUMBER_CUES = (
    "call",
    "call me at",
    "phone",
    "phone:",
    "tel.",
    "fax",
    "mobile:",
    "account",
    "account number",
    "passport",
    "SSN",
    "Telefon",
    "téléphone",
    "teléfono",
)
# Template placeholders: 9 is a digit, {w} is a word and {W} is a capitalised word.
NUMBER_TEMPLATES = (
    "999-9999",
    "999-999-9999",
    "(999) 999-9999",
    "999 9999999",
    "999-99-9999",
    "99999999",
    "9999 999999",
)
EMAIL_TEMPLATES = (
    "{w} at {w} dot {top}",
    "{w} [at] {w} [dot] {top}",
    "{w}(at){w}.{top}",
    "{w} dot {w} at {w} dot {top}",
)
# Negative examples, left unlabelled here; the last few are detected by the regex patterns instead.
NEGATIVE_TEMPLATES = (
    "{W}",
    "{W}",
    "{W} {W}",
    "{W} {W} {W}",
    "{W}, {W} 9.9",
    "9999",
    "99.99.9999",
    "9.9.",
    "99 {w}",
    "{w}=9{w}99",
    "at {w}",
    "{w} at the {w}",
    "dot {w}",
    "dear {w}",
    "name {w}",
    "by {W}",
    "is {W}",
    "call {w}",
    "{w}.{top}",
    "{w}. {W}",
    "{w}: {W}",
    "{w}, {W}",
    "[{w}]",
    "({w})",
    "9999999999999999",
    "99.99.199.9",
    "+9 (999) 999-9999",
    "{w}.99@{w}.{top}",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu")

_CuedMention = tuple[str, str, str | None]


def generate_synthetic_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` (text, spans) examples, each mixing synthetic mentions with words from one background text."""
    generator = _ExampleGenerator(seed)
    word_lists = [words for text in background_texts if (words := text.split())]
    word_lists = word_lists or [
        [generator.word() for _ in range(50)] for _ in range(count)
    ]
    return [
        generator.example(word_lists[index % len(word_lists)]) for index in range(count)
    ]


class _ExampleGenerator(random.Random):
    """Random generator of words, (cue, mention, kind) tuples and complete training examples."""

    def word(self) -> str:
        return "".join(
            self.choice("bdfgklmnprstvz") + self.choice("aeiou")
            for _ in range(self.randint(2, 4))
        )

    def fill(self, template: str) -> str:
        generators = {
            "9": lambda: str(self.randrange(10)),
            "{w}": self.word,
            "{W}": lambda: self.word().capitalize(),
            "{top}": lambda: self.choice(TOP_LEVEL_DOMAINS),
        }
        return re.sub(r"9|\{\w+\}", lambda match: generators[match[0]](), template)

    def variant(self, mention: str) -> str:
        return self.choices(
            (mention, mention.lower(), mention + "s" * mention[-1].isalpha()), (6, 3, 1)
        )[0]

    def person(self) -> list[_CuedMention]:
        name = self.fill(self.choice(("{W}", "{W} {W}")))
        mentions = [(self.choice(NAME_CUES), name, "name")]
        if " " in name and self.random() < 0.3:
            mentions.append(
                ("", name.lower().replace(" ", ".") + self.fill("@{w}.{top}"), None)
            )
        repeats = self.choices([name, *name.split()], k=self.choice((0, 1, 2, 3, 6)))
        return mentions + [("", self.variant(repeat), "name") for repeat in repeats]

    def number(self) -> list[_CuedMention]:
        number = self.fill(self.choice(NUMBER_TEMPLATES))
        if self.random() < 0.3:
            return [("", number, None)] * self.randint(1, 3)
        return [
            (cue, number, "personal_number")
            for cue in [self.choice(NUMBER_CUES), *[""] * self.randint(0, 2)]
        ]

    def email(self) -> list[_CuedMention]:
        return [("", self.fill(self.choice(EMAIL_TEMPLATES)), "spelled_email")]

    def harmless(self) -> list[_CuedMention]:
        n_mentions = self.choices((1, 2, 3, 6, 40), (30, 8, 4, 2, 1))[0]
        base_mention = self.fill(self.choice(NEGATIVE_TEMPLATES))
        return [
            ("", mention, None)
            for mention in [
                base_mention,
                *map(self.variant, [base_mention] * (n_mentions - 1)),
            ]
        ]

    def stutter(self, words: list[str]) -> list[_CuedMention]:
        word = self.choice([*self.choices(words, k=4), "at", "at.", "dot"])
        return [("", " ".join([word] * self.randint(3, 20)), None)]

    def example(self, words: list[str]) -> tuple[str, list[Span]]:
        generators = self.choices(
            (self.person, self.number, self.email, self.harmless), (4, 3, 1, 6), k=5
        )
        mentions = [
            mention for generate in generators for mention in generate()
        ] + self.stutter(words)
        self.shuffle(mentions)
        text = "".join(f"{word} " for word in words[: self.randrange(40)])
        spans = []
        for cue, mention, kind in mentions:
            text += f"{cue} ".lstrip()
            if kind:
                spans.append((kind, len(text), len(text) + len(mention)))
            filler_start = self.randrange(len(words))
            filler = " ".join(words[filler_start : filler_start + self.randint(2, 9)])
            punctuation = self.choice(
                (".", ",") if kind == "name" and filler[0].isupper() else ("", "", ",")
            )
            text += f"{mention}{punctuation} {filler} "
        return text, spans
