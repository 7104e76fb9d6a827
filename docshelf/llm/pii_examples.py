"""Synthetic annotated sentences for bootstrapping a PII model on unlabeled corpora.

Generating examples avoids storing real PII as training data. Each contains a value in a known PII
format or a hard negative, with or without a context prefix. All values are synthetic.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshelf.functions.scalars import hash_bucket

DEFAULT_EXAMPLE_COUNT = 6000

# The character set for each format placeholder.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
}
# (kind, formats, context prefixes) for each PII kind, followed by two families of hard negatives.
_TEMPLATE_FAMILIES = (
    (
        "email",
        "~~~~~@~~~~~~.com|~~~.~~~~##@~~~~#.~~~~~~~.org|~~~~~ [at] ~~~~~ [dot] net|~~~~ @ ~~~~~~~.de"
        "|~~~~~~(at)~~~~.fr|~~~~ at ~~~~~~ dot com",
        "E-mail:|Contact|Write to|and the|",
    ),
    (
        "ip",
        "2001:db8:&&&&:&&&&:&&&&:&&&:&&&&:&&&&|2001:db8::&&&&:&&|fe80::&&&&:&&&&:&&&&:&&&&"
        "|1##[.]##[.]#[.]1##|##.1##.##[.]##|1##.##.1##.#",
        "IP|Client address|Login from|and the|",
    ),
    (
        "card",
        "################|#### #### #### ####|####-####-####-####|####.####.####.####"
        "|37## ###### #####",
        "Card number:|Visa|Paid with|and the|",
    ),
    ("card", "37#############|4############", "Card number:|Amex|Paid with"),
    (
        "phone",
        "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####|0# ## ## ## ##"
        "|0### #######|0##/#######|+###########",
        "Phone:|Call|Tel.|and the|",
    ),
    ("phone", "##########|###-####|### ### ###|0##########", "Phone:|Call|Mobile|Fax"),
    ("ssn", "###-##-####", "SSN:|Social security number|and the|"),
    ("ssn", "#########|### ## ####", "SSN:|Social security number"),
    (
        "iban",
        "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|FR#########################"
        "|ES## #### #### #### #### ####",
        "IBAN|Account:|Transfer to|and the|",
    ),
    (
        None,
        "20##-0#-1#|0#.0#.20##|0#/1#/20##|20##-0#-2# 1#:3#|1#:2#:5#|19##-20##|978-#-###-#####-#"
        "|#.#########|#####.##|# ### ###|#.###.###|17########|17###########|#######|########"
        "|#########|## ## ## ## ## ## ##|#.#.9##.#|19## 19## 20## 20## 20##|^^########-##",
        "Date|Version|Total|It was|and the|from|",
    ),
    (
        None,
        "################|##########|###-###-####|###-#######-#######|############|^^##########",
        "Order|Invoice no.|Serial|Tracking number|SKU|Build|Ref.",
    ),
)
_ENDINGS = ("", ".", " and so on.", ", as before.", "\nThe next line.", " was noted.")


def generate_synthetic_annotations(
    spark: SparkSession, count: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and its ``spans`` (kind, start, end)."""
    kinds, formats, prefixes = zip(*_TEMPLATE_FAMILIES)
    # Oversample the hard negatives so they make up about half of the examples.
    families = [i for i, kind in enumerate(kinds) for _ in range(1 if kind else 4)]
    sampled = spark.range(count).withColumn(
        "family", _pick(F.lit(families), F.lit("family"))
    )
    chars = F.transform(
        F.split(_pick_for_family(formats, "format"), ""), _fill_placeholder
    )
    parts = sampled.select(
        F.lit(list(kinds))[F.col("family")].alias("kind"),
        F.ltrim(F.concat(_pick_for_family(prefixes, "opening"), F.lit(" "))).alias(
            "opening"
        ),
        F.array_join(chars, "").alias("value"),
        _pick(F.lit(list(_ENDINGS)), F.lit("ending")).alias("ending"),
    )
    span = (
        "struct(kind, length(opening) AS start, length(opening) + length(value) AS end)"
    )
    return parts.selectExpr(
        "concat(opening, value, ending) AS text",
        f"if(kind IS NULL, array(), array({span})) AS spans",
    )


def _pick(choices: Column, salt: Column) -> Column:
    return choices[hash_bucket(F.size(choices), "id", salt)]


def _pick_for_family(choices: Sequence[str], salt: str) -> Column:
    return _pick(F.split(F.lit(list(choices))[F.col("family")], r"\|"), F.lit(salt))


def _fill_placeholder(letter: Column, place: Column) -> Column:
    substitutions = (
        F.when(letter == placeholder, _pick(F.split(F.lit(alphabet), ""), place))
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return F.coalesce(*substitutions, letter)
