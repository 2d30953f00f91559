"""Find secrets in texts: known formats, and strings that compression finds surprising.

A string next to a word like ``password`` is measured by its novelty: the bytes that
zstandard needs for it beyond ordinary text and the text around it, primed with a
dictionary of source code and common identifiers.  Names, paths and repeated values compress well; random
keys do not, and are reported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.sources.tables import read_table

ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

CONTEXT = re.compile(
    r"passw|passphrase|secret|token|credential|private[ _-]?key|api[ _-]?key|bearer|authorization", re.IGNORECASE | re.ASCII
)
CONTEXT_WORDS = ("pass", "secret", "token", "credential", "key", "bearer", "authorization")
#: Shorter strings take about as many bytes when they are words as when they are random.
LEAST = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")

#: Code and identifiers that surround configuration values; text like it costs few bytes.
CODE_DICTIONARY = b"""
import os import sys from config import settings def get_password(self): return self.password
const token = process.env.ACCESS_TOKEN; let apiKey = config.get("api_key"); secret = "changeme"
public static final String AUTHORIZATION_HEADER = "Authorization"; Bearer access_token refresh_token
client_id client_secret username password_hash private_key public_key session_id user_id request_id
database_url connection_string example placeholder your_api_key_here xxxxxxxxxxxxxxxxxxxxxxxx
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ application/json text/html utf-8
http://localhost:8080/api/v1/users https://www.example.com/index.html /usr/local/bin/python
"""

#: Read before the surroundings, so that ordinary letters cost little also where these are short.
ORDINARY_TEXT = """The responsibilities of international organisations were characteristically misunderstood, notwithstanding considerable
administrative experience. Telecommunication companies disproportionately underestimated environmental consequences; nevertheless,
their representatives acknowledged the transformation. Die Versicherungsgesellschaften und Rechtsanwaltskanzleien beschleunigen die
Zusammenarbeit. Les gouvernements reconnaissent immédiatement l'administration. Las organizaciones internacionales desarrollaron.
class AbstractConnectionHandler(BaseRequestHandler): def get_default_configuration(self, maximum_number_of_connections=None):
MAX_CONNECTION_TIMEOUT = DEFAULT_BUFFER_SIZE; application/x-www-form-urlencoded; createAuthenticationProvider(userSessionManager)
/usr/local/share/applications/documentation state-of-the-art implementation-dependent test_invalid_argument_raises_exception
"""

KINDS = ("assign", "access", "hex", "novel")
FOUND = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known formats, kind as a position in ``KINDS``."""
    found, lower = [], text.lower()
    if any(w in lower for w in ASSIGNED_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


class Novelty:
    """Marginal compressed size of strings within their surroundings."""

    def __init__(self, dictionary: bytes = CODE_DICTIONARY):
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False)

    def bytes_per_char(self, text: str, start: int, end: int, around: int = 200) -> float:
        """Extra compressed bytes for each character of ``text[start:end]``."""
        value, near = text[start:end], ORDINARY_TEXT + text[max(0, start - around) : start] + text[end : end + around]
        if "_" in value and value.isupper():  # the name of a constant is as ordinary as its words
            value = value.lower()
        return (self._size(near + value) - self._size(near)) / len(value)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode("utf-8", "replace")))


def novel_spans(text: str, novelty: Novelty, least: float = 0.75, reach: int = 40) -> list[tuple[int, int, int]]:
    """Strings within ``reach`` characters after a sensitive word that take ``least`` bytes a character or more."""
    lower = text.lower()
    if not any(w in lower for w in CONTEXT_WORDS):
        return []
    # Of a string that itself holds sensitive words, what follows the first and the last of them is measured.
    first, last, end = {}, {}, 0
    for word in CONTEXT.finditer(text):
        for m in CANDIDATE.finditer(text, word.end(), min(len(text), word.end() + reach + LEAST)):
            if m.start() >= end:
                end = CANDIDATE.match(text, m.start()).end()  # whole, also beyond the reach
            first.setdefault(end, m.start())
            last[end] = m.start()
    spans = {(start, 3, end) for starts in (first, last) for end, start in starts.items()}
    return [s for s in spans if novelty.bytes_per_char(text, s[0], s[2]) >= least]


def find_spans(text: str | None, novelty: Novelty) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The known formats, and these with the novel strings that lie in none of them."""
    base = base_spans(text or "")
    novel = [n for n in novel_spans(text or "", novelty) if not any(a <= n[0] and n[2] <= b for a, _, b in base)]
    return base, sorted(base + novel)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts by known format, their digest, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and then
    kind.  Null and empty texts have none.  Rows are scanned where they are read,
    each by itself, so repeated rows repeat their result; other columns are ignored; no rows give no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, spans = find_spans(text.as_py(), novelty)
                kinds = [kind for _, kind, _ in base]
                digest = hashlib.sha256(_joined(base).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _joined(spans)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),) * 2]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[f.split()[0] for f in FOUND.split(", ")])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(scan, FOUND)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``.

    Overlapping spans become one mark.  Texts without secrets, nulls included, stay
    as they are; a column ``n_chars`` follows the new length.
    """

    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty()
        for texts in batches:
            yield pa.array([_without(t.as_py(), novelty, mark) for t in texts], pa.string())

    out = docs.withColumn(text_col, F.arrow_udf(clean, "string")(text_col))
    return out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _without(text: str | None, novelty: Novelty, mark: str) -> str | None:
    parts, at = [], 0
    for start, _, end in find_spans(text, novelty)[1]:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole text of all documents."""
    return find_secrets(read_table(spark, tables_dir, "documents"))
