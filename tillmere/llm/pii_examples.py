"""Generate weakly labelled training examples for the PII tagger when no annotations are available.

Synthetic names, numbers and secrets are inserted into corpus passages using templates with typical context cues.
The passages supply in-domain negative examples, and repeated mentions without a cue train the skip edges.
"""

import random
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmere.llm.frames import text_or_empty

NUM_EXAMPLES = 1500
PASSAGE_CHARACTERS = 400
# Probability of lowercasing an inserted phrase or repeated mention.
LOWERCASE_PROBABILITY = 0.25

# Templates with PII context cues and a placeholder for each entity.
POSITIVE_TEMPLATES = (
    *(
        f"{title} {{name}}"
        for title in (
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Mr",
            "Dr",
            "Frau",
            "Mme",
            "Sra.",
        )
    ),
    *(
        "Dear {name},",
        "my name is {name}",
        "My name is {name}.",
        "Name: {name}\n",
        "Regards,\n{name}\n",
    ),
    *(
        "Sincerely, {name}\n",
        "Contact {name} at {local_phone}",
        "please contact {name}",
        "signed by {name}",
    ),
    *(
        "written by {name}",
        "Patient: {name},",
        "Author: {name}\n",
        "{name} lives at {address}",
    ),
    *(
        f"{cue} {{local_phone}}"
        for cue in ("call", "Call me at", "Phone:", "Tel.", "mobile", "fax:")
    ),
    *(
        "account number {account}",
        "Account: {account}",
        "SSN {account}",
        "SSN: {account}",
        "IBAN {account}",
    ),
    *("passport no. {account}", "card number {account}", "customer id: {account}"),
    *(
        'token = "{secret}"',
        "api_key={secret}",
        "password: {secret}",
        "secret = '{secret}'",
        "Bearer {secret}",
    ),
    *(
        "API key: {secret}",
        "password is {secret}",
        "Address: {address},",
        "send it to {address}",
        "{address}",
    ),
    *(
        "Password: {secret}\n",
        "new password: {secret}",
        "password={secret}",
        "passphrase: {secret}",
    ),
)
# Templates with capitalised words, numbers and unfamiliar words that are not PII.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "in {number}",
        "page {number}",
        "Order {number}",
        "{number}",
        "Chapter {number}.",
        "{number} {number}",
    ),
    *(
        "Version {version}.",
        "on {date}",
        "commit {checksum}",
        "{checksum}",
        "{word} {word}",
        "the {word} License",
    ),
    *(
        "in {word}",
        "by {word}",
        "\n{word} {word}.\n",
        "{word} {version}",
        "Dear friends,",
        "Contact us",
        "at {word}",
    ),
    *(
        "it is {word} {word}",
        "it is. {word}. {word}",
        "{stutter}",
        "{caseless}",
        "{phrase}",
        "{word} {phrase}.",
    ),
)
# Phrases in which a PII context cue is followed by ordinary words.
HARD_NEGATIVE_PHRASES = (
    *(
        "please contact us",
        "please contact the office",
        "contact me",
        "signed by the",
        "written by hand",
        "dear all,",
    ),
    *(
        "my name is on the list",
        "password is required",
        "password is not",
        "the secret of",
        "a token of",
        "call me",
    ),
)
# Common given names, family names and street suffixes.
GIVEN_NAMES = """
    James Mary John Patricia Robert Jennifer Michael Linda David Elizabeth William Barbara Richard Susan Joseph Jessica
    Sarah Charles Karen Daniel Maria Alice Jane Peter Pierre Sophie Carlos Klaus
""".split()
FAMILY_NAMES = "Smith Johnson Williams Jones Garcia Davis Rodriguez Martinez Wilson Müller Schmidt Dubois".split()
STREET_SUFFIXES = "Street Avenue Road Lane Drive Boulevard".split()
# Code point ranges of letters in caseless scripts: Hebrew, Arabic, Devanagari, Thai, Han and Hangul.
CASELESS_SCRIPTS = (
    (0x5D0, 0x5EA),
    (0x627, 0x63A),
    (0x915, 0x939),
    (0xE01, 0xE2E),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
)


class Span(NamedTuple):
    """A PII entity's kind and code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_weak_examples(
    docs: DataFrame, examples: int = NUM_EXAMPLES, seed: int = 0
) -> list[Example]:
    """Generate the requested number of examples, each from a short passage of a hash-sampled document."""
    sampled_df = docs.select(
        F.xxhash64("doc_id", "text").alias("lot"), text_or_empty().alias("text")
    )
    sampled_df = sampled_df.where(
        F.col("lot") % (docs.count() // (2 * examples) + 1) == 0
    )
    start = (
        F.pmod(
            F.xxhash64("lot"),
            F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1)),
        )
        + 1
    )
    passages_df = sampled_df.select(
        "lot", F.substring("text", start.cast("int"), F.lit(PASSAGE_CHARACTERS))
    )
    passages = [
        row[1]
        for row in passages_df.distinct().orderBy("lot").limit(examples).collect()
    ] or [""]
    rng = random.Random(seed)
    return [
        _generate_example(passages[i % len(passages)], rng) for i in range(examples)
    ]


def _generate_example(passage: str, chance: random.Random) -> Example:
    # Drop words containing digits or "@": they could be real PII that would be labelled as ordinary text.
    parts = [
        [(None, word)] for word in passage.split(" ") if not re.search("[0-9@]", word)
    ]
    # Occasionally omit the passage to simulate short texts such as form fields.
    if chance.random() < 0.1:
        parts = []
    templates = [
        *chance.choices(POSITIVE_TEMPLATES, k=chance.randrange(3)),
        *chance.choices(HARD_NEGATIVE_TEMPLATES, k=2),
    ]
    for template in [
        *templates,
        *chance.choices(HARD_NEGATIVE_PHRASES, k=chance.random() < 0.1),
    ]:
        segments = _randomly_lowercase(list(_fill_template(template, chance)), chance)
        for insertion in [
            segments,
            *(
                _randomly_lowercase([mention], chance)
                for mention in _repeat_mentions(segments, chance)
            ),
        ]:
            parts.insert(chance.randint(0, len(parts)), insertion)

    text = ""
    spans = []
    use_uppercase = chance.random() < 0.03
    for kind, value in (segment for part in parts for segment in [*part, (None, " ")]):
        start = len(text)
        text = text + (value.upper() if use_uppercase else value)
        if kind in PII_GENERATORS:
            spans.append(Span(kind, start, len(text)))
    return Example(text, spans)


def _fill_template(
    template: str, chance: random.Random
) -> Iterator[tuple[str | None, str]]:
    for literal, slot, _, _ in string.Formatter().parse(template):
        yield None, literal
        if slot:
            yield slot, (PII_GENERATORS | NON_PII_GENERATORS)[slot](chance)


def _randomly_lowercase(
    segments: list[tuple[str | None, str]], chance: random.Random
) -> list[tuple[str | None, str]]:
    return (
        [(slot, value.lower()) for slot, value in segments]
        if chance.random() < LOWERCASE_PROBABILITY
        else segments
    )


def _repeat_mentions(
    segments: list[tuple[str | None, str]], chance: random.Random
) -> Iterator[tuple[str, str]]:
    for slot, value in segments:
        for _ in range(chance.choice([0, 0, 1, 1, 2]) if slot else 0):
            yield slot, (
                chance.choice([value, *value.split()]) if slot == "name" else value
            )


def _random_word(chance: random.Random) -> str:
    syllables = (
        chance.choice("bdfghklmnprstvz") + chance.choice("aeiouéö")
        for _ in range(chance.randint(2, 4))
    )
    return "".join(syllables).capitalize()


def _random_caseless_words(chance: random.Random, count: int) -> list[str]:
    script = chance.choice(CASELESS_SCRIPTS)
    return [
        "".join(chr(chance.randint(*script)) for _ in range(chance.randint(2, 5)))
        for _ in range(count)
    ]


def _random_name(chance: random.Random) -> str:
    given, family = (
        chance.choice([chance.choice(names), _random_word(chance)])
        for names in (GIVEN_NAMES, FAMILY_NAMES)
    )
    if chance.random() < 0.1:
        given, family = _random_caseless_words(chance, 2)
    return chance.choice([f"{given} {family}", f"{given} {family}", family])


def _random_address(chance: random.Random) -> str:
    return f"{chance.randrange(1, 10 ** chance.randint(1, 4))} {_random_word(chance)} {chance.choice(STREET_SUFFIXES)}"


def _make_digit_generator(*formats: str) -> Callable[[random.Random], str]:
    return lambda chance: re.sub(
        "#", lambda _: chance.choice(string.digits), chance.choice(formats)
    )


def _make_text_generator(
    alphabets: list[str], lengths: list[int]
) -> Callable[[random.Random], str]:
    def generate(chance: random.Random) -> str:
        chars = chance.choices(chance.choice(alphabets), k=chance.choice(lengths) - 1)
        return "".join(
            chance.sample([*chars, chance.choice(string.digits)], len(chars) + 1)
        )

    return generate


def _random_secret(chance: random.Random) -> str:
    if chance.random() < 0.3:
        return (
            chance.choice(["", "", "-", "_"])
            .join(_random_word(chance) for _ in range(chance.randint(1, 4)))
            .lower()
        )
    return _make_text_generator(
        [string.hexdigits[:16], string.ascii_letters + string.digits],
        [8, 12, 20, 32, 40, 64],
    )(chance)


PII_GENERATORS = {
    "name": _random_name,
    "local_phone": _make_digit_generator(
        "###-###-####",
        "###-####",
        "(###) ###-####",
        "0## #### ####",
        "###.###.####",
        "0### #######",
    ),
    "account": _make_digit_generator(
        "###-##-####",
        "#########",
        "############",
        "################",
        "DE####################",
    ),
    "secret": _random_secret,
    "address": _random_address,
}
NON_PII_GENERATORS = {
    "word": _random_word,
    "phrase": lambda chance: " ".join(
        _random_word(chance) for _ in range(chance.randint(1, 5))
    ).lower(),
    "caseless": lambda chance: " ".join(
        _random_caseless_words(chance, chance.randint(1, 4))
    ),
    "stutter": lambda chance: chance.choice([" ", ", ", ". "]).join(
        [_random_word(chance)] * chance.randint(2, 24)
    ),
    "number": _make_digit_generator(
        *("#" * length for length in (1, 2, 3, 4, 4, 5, 7, 9, 12, 16, 16))
    ),
    "version": _make_digit_generator("#.#", "#.##.#", "##.###.##.###"),
    "date": _make_digit_generator(
        "####-##-##", "##/##/####", "##.##.####", "####-####"
    ),
    "checksum": _make_text_generator([string.hexdigits[:16]], [8, 32, 40]),
}
