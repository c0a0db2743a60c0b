"""Synthetic PII and hard negatives in generated sentences, for training when no labelled data is available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollmood.llm.pii.candidates import extract_digits, luhn_remainder
from pollmood.llm.pii.features import NON_PII_CUES, PII_CUES

# In a format template, each key is a placeholder for one of its characters. C is a card's Luhn check digit.
_WILDCARDS = {
    "D": "0123456789",
    "N": "23456789",
    "H": "0123456789abcdef",
    "L": "abcdefgilmnorstu",
    "U": "äçéñöü",
}

_NON_PII_KIND = ""

# Formats that can be classified without context, unless a cue word indicates otherwise.
_PLAIN_FORMATS = {
    "email": (
        *(
            "LULL.DD@LLLLD.example.com",
            "ULLLL@example.org",
            "LLL.LLLL@LULLL.example",
            "LLLLU@LLL.example.net",
        ),
        *(
            "LLLL [at] example [dot] com",
            "LLL.LLLL(at)example.org",
            "LLLLDD at example dot net",
        ),
    ),
    "ip": (
        "2001:db8:HHHH:HHH:HHHH:HHHH:HH:HHHH",
        "2001:db8::HHHH:HHH",
        "2001:db8:HHHH::H",
        "fe80::HHHH:HHHH:HHHH:HHH",
    ),
    "card": (
        *(
            "4DDDDDDDDDDDDDDC",
            "5DDD DDDD DDDD DDDC",
            "4DDD-DDDD-DDDD-DDDC",
            "4DDD.DDDD.DDDD.DDDC",
            "37DD DDDDDD DDDDC",
        ),
        *(
            "5DDD/DDDD/DDDD/DDDC",
            "37DDDDDDDDDDDDC",
            "DDDDDDDDDDDDDDDD",
            "NDDD DDDD DDDD DDDD",
            "NDDD-DDDD-DDDD-DDDD",
        ),
    ),
    "phone": (
        *(
            "+1 (NDD) 555-DDDD",
            "(NDD) 555-DDDD",
            "NDD-555-DDDD",
            "NDD.555.DDDD",
            "1-NDD-555-DDDD",
            "NDD 555 DDDD",
        ),
        *(
            "+4D ND DDDD DDDD",
            "+4D NDD DDDDDDD",
            "+3D N DD DD DD DD",
            "+3DDDDDDDDDD",
            "+3DD NDD DDD",
        ),
        *(
            "0N DD DD DD DD",
            "0N.DD.DD.DD.DD",
            "0ND DDDD DDDD",
            "0NDD DDDDDDD",
            "0ND/DDDDDDDD",
            "(0NDD) DDDDDDD",
        ),
    ),
    _NON_PII_KIND: (
        *(
            "20DD-0N-1D",
            "1D.0N.20DD",
            "0N.0N.19DD",
            "0N/2D/19DD",
            "0N/1D/DD",
            "19DD-20DD",
            "20DD 20DD 20DD 20DD",
        ),
        *(
            "1D:3D:4D",
            "20DD-0N-1D 1D:2D",
            "20DD0N1D",
            "20DD0N1D1D3D4D",
            "1DDDDDDDDD",
            "1DDDDDDDDDDDD",
            "NDDDDDD",
        ),
        *(
            "NDD-NDD",
            "ND DDD",
            "N DDD DDD",
            "ND.DDD.DDD",
            "NDDD.DD",
            "D.DDDDDDD",
            "D.DDDDDDDDDDDDDDDD",
            "$NDDDDDD",
        ),
        *(
            "DD DD DD",
            "ND ND ND ND ND ND",
            "1D.D.1DDDD.NDD",
            "3DD.4DD.DD.D",
            "978-D-DD-DDDDDD-D",
            "978DDDDDDDDDD",
        ),
        *(
            "NDDDDDDDDDDDDDDDDDDDDD",
            "DDDDDDDDDDDD DDDDDDDDDDDD",
            "NDDDD-DDDD",
            "+N.DDDDD",
            "+ND DDD",
            "LULL@2x.png",
        ),
        *(
            "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
            "HHaDDDDDDDDDDDDDDDDfHH",
            "HHHcDDDDDDDDDDeHH",
            "LLL/DDDDDDDDDD/",
        ),
        *("DDDDDDDDDDDDDDDDbHHH", "HHHdDDDDDDDDDDDDDDDD", "LLLL=DDDDDDDDDDDDDDDD"),
        *(
            "DDDDDDDD-DDDD-4DDD-9DDD-HHHHHHHHHHHH",
            "NDD DDD DDD EUR",
            "+N (DDD) DDD-DDDD DDD.DDD.DDD.DDD",
        ),
        *("N DDDDDDDDDDDDDDDDDDDD", "NDD-DDDD DD"),
    ),
}

# Formats that are ambiguous without a cue word.
_CUED_FORMATS = {
    "card": ("4DDDDDDDDDDDC", "NDDDDDDDDDDDDDD"),
    "phone": ("NDD555DDDD", "555-DDDD", "0DDDDDDDDDD", "NDD DDD DDD", "NDD DD DD DD"),
    _NON_PII_KIND: (
        "DDDDDDDDDDDDDDDD",
        "NDDD-DDDD-DDDD-DDDD",
        "NDD-DDD-DDDD",
        "NDDDDDDDDD",
        "NDD-DDDD",
        "0DDDDDDDDDD",
    ),
}

# Neutral filler words, and the delimiters that may surround a value.
_FILLERS = (
    "the",
    "was",
    "see",
    "from",
    "and",
    "here",
    "und",
    "mit",
    "pour",
    "les",
    "con",
    "que",
    "at",
    "is",
    "me",
)
_LEFT_DELIMITERS = (" ", " ", " ", ": ", "\n", " (", ' "', ". ", " | ")
_RIGHT_DELIMITERS = (" ", " ", ". ", ", ", "\n", ") ", '" ', "! ", "; ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `count` short texts with one synthetic value each. `spans` holds its span, or is empty for non-PII."""

    def random_index(num_choices: Column | int, *salts: Column | str) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), *map(F.lit, salts)), F.lit(num_choices)
        ).cast("int")

    def to_array(options: Sequence[str]) -> Column:
        return F.split(F.lit("\t".join(options)), "\t")

    def choose(options: Sequence[str], salt: str) -> Column:
        return to_array(options)[random_index(len(options), salt)]

    def fill_wildcard(char: Column, index: Column) -> Column:
        replacements = (
            F.when(char == name, to_array(charset)[random_index(len(charset), index)])
            for name, charset in _WILDCARDS.items()
        )
        return F.coalesce(*replacements, char)

    formats = [
        (kind, template, str(formats_by_kind is _CUED_FORMATS))
        for formats_by_kind in (_PLAIN_FORMATS, _CUED_FORMATS)
        for kind, templates in formats_by_kind.items()
        for template in templates
    ]
    kind, template, needs_cue = (
        choose(column, "format") for column in zip(*formats, strict=True)
    )
    cues = PII_CUES | {_NON_PII_KIND: NON_PII_CUES}
    cue = F.coalesce(
        *(F.when(kind == name, choose(words, "cue")) for name, words in cues.items())
    )
    prefix = F.concat_ws(
        " ",
        choose(_FILLERS, "first"),
        F.when(needs_cue.cast("boolean") | (random_index(3, "cued") == 0), cue),
        F.when(random_index(3, "apart") == 0, choose(_FILLERS, "between")),
    )
    samples = spark.range(count).select(
        "id",
        kind.alias("kind"),
        F.concat(prefix, choose(_LEFT_DELIMITERS, "opener")).alias("before"),
        F.array_join(F.transform(F.split(template, ""), fill_wildcard), "").alias(
            "value"
        ),
    )
    check_digit = (
        10 - luhn_remainder(F.concat(extract_digits(F.col("value")), F.lit("0")))
    ) % 10
    value = F.replace("value", F.lit("C"), check_digit.cast("string"))
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return samples.select(
        F.concat(
            "before",
            value,
            choose(_RIGHT_DELIMITERS, "closer"),
            choose(_FILLERS, "last"),
        ).alias("text"),
        F.filter(F.array(span), lambda x: x["kind"] != _NON_PII_KIND).alias("spans"),
    )
