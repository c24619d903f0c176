"""Synthetic labelled sentences for bootstrapping a span classifier when no annotated data is available.

All values are randomly generated from the templates below; none is real personal data.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# In a template, "<d4>" expands to four random digits, and "<x16-40>" to between 16 and 40 hex digits.
_ALPHABETS = {
    "d": string.digits,
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
}

_PRIVATE_KEY_TEMPLATES = [
    "-----BEGIN PRIVATE KEY-----\n<b64>\n<b8-40>=\n-----END PRIVATE KEY-----",
    "-----BEGIN RSA PRIVATE KEY-----\n<b64>",
]

# Each entry is (kind, context prefixes, value templates). The kind is None for hard negatives.
_TEMPLATES = (
    (
        "card",
        ["card ", "Visa: ", "credit card number "],
        ["4<d3> <d4> <d4> <d4>", "5<d15>", "<d4>-<d4>-<d4>-<d4>"],
    ),
    ("phone", ["call ", "Phone: ", "tel. "], ["+<d3> <d5>", "+<d2> <d3> <d3>"]),
    (
        "phone",
        ["", "call "],
        ["+1 (<d3>) <d3>-<d4>", "+1 <d3>-<d3>-<d4>", "+<d2> <d3> <d3> <d4>"],
    ),
    (
        "local_phone",
        ["", "", "call ", "Fax: "],
        ["(<d3>) <d3>-<d4>", "<d3>-<d3>-<d4>", "<d3>.<d3>.<d4>"],
    ),
    (
        "local_phone",
        ["phone ", "Tel: ", "mobile ", "call me on "],
        ["0<d2> <d4> <d4>", "<d10>", "<d3> <d3> <d4>"],
    ),
    ("national_id", ["", "SSN ", "social security number "], ["<d3>-<d2>-<d4>"]),
    ("national_id", ["SSN: ", "tax id "], ["<d9>", "<d3> <d2> <d4>"]),
    (
        "iban",
        ["", "IBAN ", "account: "],
        ["DE<d20>", "GB<d2><U4><d14>", "FR<d2> <d4> <d4> <d4> <d4> <d4> <d3>"],
    ),
    (
        "ipv6",
        ["", "host ", "IP "],
        [
            "2001:db8:<x4>:<x1-4>:<x4>:<x4>:<x1-4>:<x4>",
            "2001:db8::<x4>",
            "fe80::<x4>:<x4>",
        ],
    ),
    (
        "masked_email",
        ["", "write to "],
        ["<l3-9> [at] <l5> [dot] org", "<l4>.<l6>(at)<l7>.com"],
    ),
    (
        "secret",
        ["password=", "pwd: ", 'token = "', "api_key='", "Secret: "],
        ["<x16-40>", "<w8-24>", "<l6-9><d2>"],
    ),
    (
        "secret",
        ["password: ", "passwd=", 'password = "', '"pwd": "'],
        ["<l6-14>", "<d6-8>"],
    ),
    (
        "access_key",
        ["", "", "key ", "export ID="],
        ["AKIA<U16>", "ASIA<U16>", "ghp_<w36>", "sk-<w32>"],
    ),
    ("access_key", ["Bearer ", "token ", "API key "], ["<w24-48>", "<x32-40>"]),
    (
        "url_password",
        ["postgres://app:", "https://user:", "redis://:"],
        ["<w6-24>", "<l4-12>", "<l5>%<d2><w4>"],
    ),
    ("private_key", ["", "", 'key = "'], _PRIVATE_KEY_TEMPLATES),
    (
        None,
        ["", "order ", "invoice no. ", "tracking: ", "#"],
        ["<d2-8>", "<d9-12>", "<d13-22>", "<d4>-<d6>"],
    ),
    (
        None,
        ["item ", "order ", "ticket ", "serial: "],
        ["<d3>-<d3>-<d4>", "<d3>-<d2>-<d4>", "AB<d10>", "<U20-24>"],
    ),
    (None, ["", "ISBN "], ["978-<d1>-<d3>-<d5>-<d1>", "978<d10>"]),
    (
        None,
        ["", "date: ", "at ", "from "],
        ["20<d2>-0<d1>-1<d1>", "1<d1>:<d2>:<d2>", "19<d2>-20<d2>"],
    ),
    (
        None,
        ["", "total ", "price: "],
        [
            "<d3> <d3> <d3>",
            "<d1>.<d8-14>",
            "+<d2>.<d2>",
            "+<d3> <d3>",
            "<d2> <d2> <d2>",
        ],
    ),
    (
        None,
        ["", "version ", "build "],
        ["<d2>.<d1>.9<d3>.<d3>", "<d1>.9<d2>.<d3>.<d3>"],
    ),
    (
        None,
        ["", "commit ", "sha256: ", "checksum=", "/files/"],
        ["<x40>", "<x32>", "<x8>-<x4>-<x4>-<x4>-<x12>"],
    ),
    (
        None,
        ["name=", "note: ", 'title = "', "id=", "https:"],
        ["<l6-14>", "<l4>_<l6>", "<w6-16>", "//<l7>"],
    ),
    (
        None,
        ["the key point: ", "the secret is this: ", "by the same token: "],
        ["<l6-12>"],
    ),
    (
        None,
        ["The key: ", "one secret: ", "token = ", "key=", "password = "],
        ["<l6-14>"],
    ),
    (None, ["", "using ", "call "], ["a::b", "a::b::c", "face::add", "db::feed"]),
    (None, ["", "see ", "/"], ["<l6>-<l8>-<l5>-<d4>", "<l8>_<l9>_v<d1>", "XY<d2><U8>"]),
)


def generate_training_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans`` as input for ``train_span_classifier``."""
    rng = random.Random(seed)
    examples_json = json.dumps([_generate_example(rng) for _ in range(count)])
    schema = "ARRAY<STRUCT<text: STRING, spans: ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(examples_json), schema))
    )


def _generate_example(rng: random.Random) -> dict:
    def render_template(template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return "".join(
                rng.choices(
                    _ALPHABETS[match[1]],
                    k=rng.randint(int(match[2]), int(match[3] or match[2])),
                )
            )

        return re.sub(r"<(\w)(\d+)-?(\d*)>", expand_placeholder, template)

    kind, prefixes, value_templates = rng.choice(_TEMPLATES)
    prefix = render_template("<l2-8> " * rng.randint(0, 5)) + rng.choice(prefixes)
    value = render_template(rng.choice(value_templates))
    suffix = (
        prefix[-1] if prefix.endswith(("'", '"')) else rng.choice(["", "", ".", ","])
    )
    if kind == "url_password":
        suffix = render_template("@<l2-9>/<l4>")
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {
        "text": prefix
        + value
        + suffix
        + render_template(" <l2-8>" * rng.randint(0, 4)),
        "spans": spans,
    }
