"""Synthetic labelled training data. All values, both PII and hard negatives, are randomly generated."""

import re
from collections.abc import Iterator
from functools import partial
from random import Random

from pyspark.sql import DataFrame, SparkSession

from boxmart.llm.pii.candidates import luhn_sum
from boxmart.llm.tasks import map_rows

# Format placeholders: N = digit, P = digit from 2 to 9, B = byte, H = four hex digits, W = word, T = top-level domain,
# Y = year, L = Luhn check digit.
_VALUE_FORMATS = {
    "email": "W@W.T|W.WNN@W.W.T|Wé.W@W.T|W [at] W [dot] T|W(at)W.T|W.W at W dot T|W @ W.T|W{at}W{dot}T",
    "ip": "B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|H:H:H:H:H:H:H:H|2001:H::H|fe80::H:H:H:H|H:H:H::H:H",
    "card": "4NNNNNNNNNNNNNNL|4NNN NNNN NNNN NNNL|5NNN-NNNN-NNNN-NNNL|4NNN.NNNN.NNNN.NNNL|5NNN.NNNN.NNNN.NNNL"
    "|37NN NNNNNN NNNNL|5NNN/NNNN/NNNN/NNNL|5NNNNNNNNNNNNNNL",
    "phone": "+1 (NNN) PNN-NNNN|+PN NN NNNNNNN|+PN/NNN/NNNNNN|(PNN) PNN-NNNN|PNN-PNN-NNNN|PNN.PNN.NNNN|1-8NN-PNN-NNNN"
    "|0PN NNNN NNNN|0P NN NN NN NN|0P.NN.NN.NN.NN|0PNN/NNNNNNN|(0PN) NNNNNNNN|00PN NNN NNNNNN",
    None: "Y-0P-1N|1N.0P.Y|0P/1N/Y|Y-0P-2N 1N:NN:NN|Y-Y|Y Y Y|P PNN NNN|PN.NNN.NNN|P.NNN.NNN.NNN|PN.NNNNNN|1N:NN:NN"
    "|978-N-NNNN-NNNN-N|978NNNNNNNNNN|HHHHHHHHHH|HH-H-H-H-HHH|NN:NN:NN:NN:NN:NN|N.N.NN.NNNN|P @ N.NN|W@N.N.NN|W::H"
    "|B B B B B B|N N NN N NNN NN N|NNNNNNNNNNNNNNNN|NNNN NNNN NNNN NNNN|1NNNNNNNNNNNN|N.N.N.N.N.N|NNNNN-NNNN",
}
# These formats are labelled as phone numbers only when preceded by a phone cue.
_AMBIGUOUS_FORMATS = (
    "PNNNNNNNNN|PNN NNN NNN|PNN-NNNN|PNN NNN NNNN|0NNNNNNNNNN|PNN NN NN NN"
)
_CUE_PHRASES = {
    "email": "email|E-Mail:|contact|write to|courriel :|correo",
    "ip": "IP|host|the server at|client address|ssh to",
    "card": "card|Visa:|paid with|Kreditkarte|carte bancaire|tarjeta|card number is",
    "phone": "phone|Tel.|call me on|call|mobile:|Telefon|téléphone :|teléfono|fax|phone number is",
    None: "order|invoice no.|serial number|ISBN|ref:|tracking id|version|build|total|price $|date:|ticket #",
}
_SYLLABLES = (
    "an be co da el fi go hu in jo ka le mi no or pa ri so ta un ver the of and".split()
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` with ground-truth ``spans`` (kind, start, end), deterministic per seed."""
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_rows(spark.range(count), partial(_generate_examples, seed), schema)


def _generate_examples(seed: int, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        rng = Random(f"{seed}:{row['id']}")
        text, spans = "", []
        for _ in range(2):
            cues, kind, value_format = _sample_format(rng)
            text += "".join(
                f"{word} "
                for word in [*(_word(rng) for _ in range(rng.randrange(8))), *cues]
            )
            value = _fill_format(value_format, rng)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", ". ", ", ", "\n"])
        yield {"text": text, "spans": spans}


def _sample_format(rng: Random) -> tuple[list[str], str | None, str]:
    """Sample an optional cue phrase, a PII kind (None for a hard negative) and a value format."""
    kind = rng.choice([*_VALUE_FORMATS, "phone", None, None])
    cues = [rng.choice(_CUE_PHRASES[kind].split("|"))] if rng.random() < 0.5 else []
    is_ambiguous = rng.random() < 0.25 and (kind is None or (kind == "phone" and cues))
    return (
        cues,
        kind,
        rng.choice(
            (_AMBIGUOUS_FORMATS if is_ambiguous else _VALUE_FORMATS[kind]).split("|")
        ),
    )


def _word(rng: Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _fill_format(value_format: str, rng: Random) -> str:
    generators = {
        "N": lambda: rng.randrange(10),
        "P": lambda: rng.randrange(2, 10),
        "B": lambda: rng.randrange(256),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "W": lambda: _word(rng),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "info"]),
        "Y": lambda: rng.randrange(1900, 2040),
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in value_format
    )
    return value.replace("L", str(-luhn_sum(re.sub(r"\D", "", value) + "0") % 10))
