"""License detection by ordered signature rules.

Each license is known by its name, its SPDX id and its web address, and each of them
appears in several kinds of statement; the rules are all combinations.  A rule's
regular expression runs only if the license's keyword is in the text.  Where finds
overlap, the one inside another goes, and of equal ones that of the stronger rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .tables import add_columns, column, documents, text_rows, with_columns
from .words import Words, blocks, is_alphanumeric

#: Phrases that always count, wherever their words stand one after the other.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label | keyword | name | SPDX id | web address; names and ids are patterns whose
#: spaces stand for any separators between words, " ?" for separators or none.
LICENSES = """
gpl-2.0 | gnu | gnu (general public license|gpl) (version |v ?)2 | gpl-2\\.0(-only|-or-later|\\+)? | gnu.org/licenses/old-licenses/gpl-2.0
gpl-3.0 | gnu | gnu (general public license|gpl) (version |v ?)3 | gpl-3\\.0(-only|-or-later|\\+)? | gnu.org/licenses/gpl-3.0
lgpl | lesser general | gnu lesser general public license | lgpl-[23]\\.[01](-only|-or-later|\\+)? | gnu.org/licenses/lgpl
agpl | affero | gnu affero general public license | agpl-3\\.0(-only|-or-later|\\+)? | gnu.org/licenses/agpl
gfdl | free documentation | gnu free documentation license | gfdl-1\\.[1-3] | gnu.org/licenses/fdl
apache-2.0 | apache | apache license (version |v ?)?2 0 | apache-2\\.0 | apache.org/licenses/license-2.0
mit | mit | mit license | mit | opensource.org/licenses/mit
bsd | bsd | bsd (style )?license | bsd | opensource.org/licenses/bsd-license
bsd-2-clause | bsd | (simplified bsd|bsd 2 clause) license | bsd-2-clause | opensource.org/licenses/bsd-2-clause
bsd-3-clause | bsd | (new bsd|modified bsd|bsd 3 clause) license | bsd-3-clause | opensource.org/licenses/bsd-3-clause
bsd-4-clause | bsd | (original bsd|bsd 4 clause) license | bsd-4-clause | spdx.org/licenses/bsd-4-clause
0bsd | bsd | (zero clause bsd|bsd zero clause) license | 0bsd | opensource.org/licenses/0bsd
isc | isc | isc license | isc | opensource.org/licenses/isc
mpl-1.1 | mozilla | mozilla public license (version |v ?)?1 1 | mpl-1\\.1 | mozilla.org/mpl/1.1
mpl-2.0 | mozilla | mozilla public license (version |v ?)?2 0 | mpl-2\\.0 | mozilla.org/mpl/2.0
epl-1.0 | eclipse | eclipse public license (version |v ?)?1 0 | epl-1\\.0 | eclipse.org/legal/epl-v10
epl-2.0 | eclipse | eclipse public license (version |v ?)?2 0 | epl-2\\.0 | eclipse.org/legal/epl-2.0
cddl | common development | common development and distribution license | cddl-1\\.[01] | opensource.org/licenses/cddl
cpl | common public | common public license | cpl-1\\.0 | opensource.org/licenses/cpl
eupl | european union public | european union public licen[cs]e | eupl-1\\.[0-2] | joinup.ec.europa.eu/licence
artistic-2.0 | artistic | artistic license 2 0 | artistic-2\\.0 | opensource.org/licenses/artistic-2.0
boost | boost software | boost software license | bsl-1\\.0 | boost.org/license
zlib | zlib | zlib license | zlib | opensource.org/licenses/zlib
unlicense | unlicense | the unlicense | unlicense | unlicense.org
wtfpl | wtfpl | wtfpl | wtfpl | wtfpl.net
postgresql | postgresql | postgresql licen[cs]e | postgresql | opensource.org/licenses/postgresql
python | python software foundation | python software foundation license | psf-2\\.0 | docs.python.org/3/license
ofl | open font | sil open font license | ofl-1\\.1 | scripts.sil.org/ofl
odbl | open database | open database license | odbl-1\\.0 | opendatacommons.org/licenses/odbl
odc-by | data commons attribution | open data commons attribution license | odc-by-1\\.0 | opendatacommons.org/licenses/by
cc0 | creative commons zero | creative commons zero | cc0-1\\.0 | creativecommons.org/publicdomain/zero
cc-by | creative commons | creative commons attribution | cc-by-[1-4]\\.[05] | creativecommons.org/licenses/by
cc-by-sa | creative commons | creative commons attribution share ?alike | cc-by-sa-[1-4]\\.[05] | creativecommons.org/licenses/by-sa
cc-by-nc | creative commons | creative commons attribution non ?commercial | cc-by-nc-[1-4]\\.[05] | creativecommons.org/licenses/by-nc
cc-by-nd | creative commons | creative commons attribution no ?deriv(ative)?s | cc-by-nd-[1-4]\\.[05] | creativecommons.org/licenses/by-nd
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike | cc-by-nc-sa-[1-4]\\.[05] | creativecommons.org/licenses/by-nc-sa
public-domain | public domain | (released into|dedicated to|in) the public domain | cc-pddc | creativecommons.org/publicdomain/mark
proprietary | all rights | all rights reserved | licenseref-proprietary | copyright.gov/title17
"""

#: Kinds of statement, strongest first: what they add to a name, and how sure they are.
STATEMENTS = [
    ("spdx license identifier {id}", 1.0),
    ("(licensed|released|distributed|available|published) under (the )?(terms of )?(the )?{name}", 0.95),
    ("(subject to|governed by|covered by) (the )?(terms of )?(the )?{name}", 0.9),
    ("under (the )?{name}", 0.85),
    ("{address}", 0.8),
    ("{name}", 0.6),
]

_WORD = rb"0-9a-z\x80-\xff"
_LOWER = bytes(range(256)).lower()


@dataclass(frozen=True)
class Rule:
    label: str
    sureness: float
    pattern: re.Pattern[bytes]


def _pattern(words: str) -> re.Pattern[bytes]:
    between = rb"[^" + _WORD + rb"]"
    body = words.encode().replace(b" ?", between + b"*").replace(b" ", between + b"+")
    return re.compile(rb"(?<![" + _WORD + rb"])(?:" + body + rb")(?![" + _WORD + rb"])")


@lru_cache(1)
def rules() -> dict[bytes, list[Rule]]:
    """All rules in order of strength, by the keyword that a text must hold."""
    found: dict[bytes, list[Rule]] = {}
    rows = [[part.strip() for part in line.split(" | ")] for line in LICENSES.strip().splitlines()]
    for statement, sureness in STATEMENTS:
        for label, keyword, name, spdx, address in rows:
            # Identifiers and addresses don't hold the keyword, but these.
            gate = "spdx" if "{id}" in statement else address.split("/")[0] if "{address}" in statement else keyword
            # An optional word takes its separator along.
            words = statement.format(id=spdx, name=name, address=re.escape(address).replace("\\-", "-"))
            found.setdefault(gate.encode(), []).append(Rule(label, sureness, _pattern(words)))
    return found


@lru_cache(1)
def _phrases() -> list[tuple[bytes, str, re.Pattern[bytes]]]:
    return [(p.split()[0].encode(), label, _pattern(p)) for p, label in PHRASES.items()]


def resolve(finds: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The finds that lie in no other; of equal spans that of the stronger rule."""
    kept: list[tuple[int, int, Rule]] = []
    reach = -1
    for start, end, rule in sorted(finds, key=lambda f: (f[0], -f[1], -f[2].sureness)):
        if end > reach:
            kept.append((start, end, rule))
            reach = end
    return kept


def scan_text(text: bytes) -> tuple[list[tuple[int, str]], list[tuple[int, int, Rule]]]:
    """Starts and labels of the base phrases, and the resolved finds of the rules."""
    base = [
        (m.start(), label) for first, label, pattern in _phrases() if first in text for m in pattern.finditer(text)
    ]
    finds = [
        (*m.span(), rule) for keyword, group in rules().items() if _holds(text, keyword)
        for rule in group for m in rule.pattern.finditer(text)
    ]
    return base, resolve(finds)


def _holds(text: bytes, keyword: bytes) -> bool:
    """Whether all words of the keyword are in the text, whatever separates them."""
    return all(word in text for word in keyword.split())


def _scan(schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words(column(block, "text"), is_alphanumeric())
            data, rows = words.data.tobytes().translate(_LOWER), []
            for i, (at, end) in enumerate(zip(words.offsets.tolist(), words.offsets[1:].tolist())):
                base, finds = scan_text(data[at:end])
                places = np.searchsorted(words.start, [at + b for b, _ in base]) - words.first[i]
                labels = {label for _, label in base}
                rows.append((
                    len(base), int(places.min()) if base else None, int(places.max()) if base else None,
                    ",".join(sorted(labels)), ",".join(sorted(labels | {f[2].label for f in finds})),
                    max([0.5 * bool(base), *(f[2].sureness for f in finds)]),
                ))
            names = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield with_columns(block, {"n_words": words.counts()} | dict(zip(names, map(list, zip(*rows)))), schema)

    return run


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licenses that each text names or is under.

    ``n_words``: words of digits, letters a-z (A-Z lower-cased) and characters beyond
    ASCII.  ``n_base, first_word, last_word``: how often the base phrases occur, and at
    which words, from 0, the first and the last one start (null without any).
    ``base_labels`` and ``labels``: distinct labels of the base phrases, and with those
    of the rules, sorted and joined by commas.  ``score``: sureness of the strongest
    statement, 0 without any.

    Null and empty texts have no words and no labels.  Rows keep their other columns,
    but those with one of the new names are replaced.
    """
    kind = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return add_columns(text_rows(docs, text), _scan, kind, text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License statements in each document."""
    return scan_licenses(documents(spark, root).select("doc_id", "text")).drop("text")
