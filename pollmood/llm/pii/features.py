"""Format and context features that the gradient-boosted trees use to classify PII candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollmood.llm.pii.candidates import (
    KINDS,
    extract_digits,
    is_card_number,
    is_ip_address,
)

# Cue words that typically precede each kind of PII, in English, German, French and Spanish.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "host", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}

# Cue words that typically precede a non-PII number.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "ean",
        "sku",
        "part",
        "ticket",
        "ref",
        "id",
        "version",
    ),
    *("build", "total", "token", "hash", "rechnung", "commande", "pedido"),
)


def _has_preceding_cue(before: Column, cues: tuple[str, ...]) -> Column:
    """Check whether any of the last three words in `before` is a cue word."""
    return before.rlike(rf"(?iU)\b(?:{'|'.join(cues)})(?:\W+\w+){{0,2}}\W*\z")


def features(candidate: Column) -> Column:
    """Return a candidate's features as an array of doubles in a fixed order."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    format_features = {
        **{name: kind == name for name in KINDS},
        **{
            char: F.length(value) - F.length(F.replace(value, F.lit(char)))
            for char in " .-/:(+"
        },
        "digits": F.length(extract_digits(value)),
        "digit groups": F.regexp_count(value, F.lit("[0-9]+")),
        "first group": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "last group": F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        "leading zero": value.startswith("0"),
        "valid card": is_card_number(value),
        "valid address": is_ip_address(value),
        "shortened address": value.contains("::"),
        "year": value.rlike(r"\A(?:19|20)[0-9]{2}\b|\b(?:19|20)[0-9]{2}\z"),
        "file name": value.rlike(r"(?i)\.(?:png|jpe?g|gif|svg|pdf|html?|txt|js|css)\z"),
    }
    context_features = {
        "personal cue": F.coalesce(
            *(
                F.when(kind == name, _has_preceding_cue(before, PII_CUES[name]))
                for name in KINDS
            )
        ),
        "impersonal cue": _has_preceding_cue(before, NON_PII_CUES),
        "inside a word": before.rlike(r"[\p{L}0-9_/=]\z")
        | after.rlike(r"\A[\p{L}0-9_/]"),
        "inside a number": before.rlike(r"[0-9][.,:-]\z")
        | after.rlike(r"\A[.,:-][0-9]"),
        "amount": before.rlike(r"(?<!\S)\p{Sc} ?\z")
        | after.rlike(r"(?i)\A ?(?:\p{Sc}|%|eur|usd|km|kg)(?![^\s.,])"),
    }
    return F.array(
        *(
            feature.cast("double")
            for feature in (format_features | context_features).values()
        )
    )
