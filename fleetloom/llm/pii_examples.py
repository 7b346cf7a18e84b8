"""Generate annotated sentences to train the PII model for corpora that have no annotations of their own.

All values are synthetic: random digits and letters in common formats of PII and of numbers that only resemble it. In a
template, ``#`` is a digit, ``N`` a digit from 2 to 8, ``x`` a hexadecimal digit, ``A`` an uppercase letter, ``~`` a
name, ``L`` a Luhn check digit and ``KK`` the check digits of an IBAN.
"""

import json
import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from fleetloom.llm.pii import NEGATIVE_KEYWORDS, CONTEXT_KEYWORDS, UNITS

# Formats that are PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~é.~@~.com",
        "ü~@~.de",
        "~@~ñ~.es",
        "~ [at] ~ [dot] org",
        "~(at)~.net",
        "~.~[at]~[dot]com",
    ),
    "ip": (
        "1##[.]N#[.]N[.]1##",
        "N#.1##.N#[.]N#",
        "2xxx:xxxx:xxx:xxxx:xxxx:xx:xxxx:xxxx",
        "2xxx:xxx::xxxx:xxxx",
    ),
    "card": (
        "4###.####.####.###L",
        "5### #### #### ###L",
        "4##############L",
        "3###-######-####L",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N# #### ####",
        "(0N#) ### ## ##",
    ),
    "ssn": ("N##-N#-N###",),
    "iban": (
        "DEKK #### #### #### #### ##",
        "NLKKAAAA##########",
        "FRKK" + " ####" * 5 + " ###",
        "BEKK############",
    ),
}
# Formats that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "card": ("4### #### #### ####", "5###############"),
    "phone": (
        "N#########",
        "N## ### ###",
        "N##-####",
        "0N##/######",
        "0N#########",
        "N## ### ####",
    ),
    "ssn": ("N##N#N###", "N## N# N###"),
    "iban": ("AA## #### #### #### ####",),
}
# Formats of dates, times, amounts, coordinates, book and article numbers, and package versions.
HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/1#/20##",
        "19##-20##",
        "20##-0N-2# 1#:N#",
        "1#:N#:N#",
        "(19##) N#-N#",
    ),
    *(
        "N ### ###",
        "N#.###.###",
        "N.######",
        "N#.#####",
        "N###.##",
        "N######",
        "N############",
        "1N########",
    ),
    *(
        "978-#-###-#####-#",
        "N# N# N# N#",
        "N###-####-####",
        "AA##AAAA####",
        "xx:xx:xx:xx:xx:xx",
        "~é@N.#.##",
    ),
    *("N##[.]N##[.]9##[.]N##", "0.###### 0.###", "000######", "N.#.####.###"),
)
FILLER_WORDS = (
    "the",
    "and",
    "is",
    "at",
    "for",
    "see",
    "our",
    "new",
    "or",
    "und",
    "de",
    "la",
    "here",
    "was",
    "today",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences with one value each, as ``doc_id``, ``text`` and ``spans``. About half the values are PII."""
    rng = Random(seed)
    rows = [{"doc_id": doc_id, **_generate_sentence(rng)} for doc_id in range(count)]
    schema = "array<struct<doc_id: long, text: string, spans: array<struct<kind: string, start: long, end: long>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _generate_sentence(rng: Random) -> dict:
    def generate_filler() -> str:
        return " ".join(rng.choices(FILLER_WORDS, k=rng.randrange(1, 5)))

    templates = rng.choices(
        [UNAMBIGUOUS_TEMPLATES, AMBIGUOUS_TEMPLATES, None], [4, 3, 3]
    )[0]
    kind = rng.choice(list(templates or CONTEXT_KEYWORDS))
    value = _fill_template(
        rng.choice(templates[kind] if templates else HARD_NEGATIVE_TEMPLATES), rng
    )
    has_context = rng.random() < (0.5 if templates else 0.1)
    is_pii = templates is UNAMBIGUOUS_TEMPLATES or (
        templates is AMBIGUOUS_TEMPLATES and has_context
    )
    has_negative_context = not has_context and rng.random() < (0.03 if is_pii else 0.4)

    keyword = rng.choice(
        CONTEXT_KEYWORDS[kind]
        if has_context
        else NEGATIVE_KEYWORDS if has_negative_context else FILLER_WORDS
    )
    prefix = f"{generate_filler()} {keyword}{rng.choice([' ', ': ', ' is ', ' no. '])}"
    unit = f" {rng.choice(UNITS)}" if not is_pii and rng.random() < 0.2 else ""
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if is_pii
        else []
    )
    return {
        "text": f"{prefix}{value}{unit}{rng.choice([' ', ', ', '. '])}{generate_filler()}",
        "spans": spans,
    }


def _fill_template(template: str, rng: Random) -> str:
    alphabets = {
        "#": string.digits,
        "N": "2345678",
        "x": "0123456789abcdef",
        "A": string.ascii_uppercase,
    }
    country, iban_marker, body = template.rpartition("KK")
    body = re.sub("[#NxA]", lambda match: rng.choice(alphabets[match[0]]), body)
    if iban_marker:
        number = "".join(
            str(int(character, 36))
            for character in f"{body}{country}00".replace(" ", "")
        )
        return f"{country}{98 - int(number) % 97:02}{body}"
    if template.endswith("L"):
        digits = map(int, re.findall("[0-9]", body)[::-1])
        total = sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        return f"{body[:-1]}{-total % 10}"
    return re.sub(
        "~",
        lambda _: "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(2, 9))),
        body,
    )
