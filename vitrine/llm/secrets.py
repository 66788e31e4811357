"""Secrets in texts: three fixed patterns, and values that would be hard to guess.

A value in a credential context (``pwd: ...``, ``auth_key=...``) is a secret when its
guess cost is high. The cost is that of the cheapest way to cut the value into dictionary
words, dates, repeats, keyboard walks and spans that must be tried by brute force. The
dictionary has common passwords and the words that the documents use most. Addresses, paths,
times and placeholders are cheap too: they often follow such a name and aren't secret.

Pricing stops where the cost is high enough, and a stretch of text with many names is priced
once, so the time follows the length of a text, also if it is one long line.
"""

from __future__ import annotations

import heapq
import math
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import written
from vitrine.llm.words import slices
from vitrine.session import ship_package

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Ordinary words may end in the last two names, so these must begin a word or follow a sign or a small letter (``userPin``).
_NAMES = (r"password|passwd|secret|token|api_?key|[_-]key|pwd|passphrase|credentials?|private_?key|access_?key"
          r"|client_?id|auth(?:orization)?|login|(?:\b|_|\d)(?:bearer|pin)|(?-i:[a-z](?:Bearer|Pin))")
#: Names before a value that make it a credential.
CONTEXT = re.compile(
    rf"""(?:(?i:{_NAMES})["']?\x20*[:=]\x20*["']?(?:(?i:bearer|basic)\x20+)?|\b(?i:bearer)\x20+)(?=[^\t-\r\x20"'<>,;]{{6}})""")
#: A value ends here; in an address, the next parameter ends it too.
_END = re.compile(r"""[\t-\r\x20"'<>,;]|&(?=[\w.-]{1,40}=)|\Z""")
LEAST_LOG10_GUESSES = 10.0

#: Words that guessers try first, most frequent first.
WORDS = """password welcome dragon monkey qwerty letmein login admin master hello freedom shadow sunshine princess football
baseball superman batman trustno killer pepper ginger summer winter spring autumn secret access changeme default
test user root guest love angel flower cookie cheese coffee orange purple silver golden diamond computer internet
server database system manager office company account service money happy lucky magic star moon tiger lion
eagle falcon january february march april june july august september october november december monday friday""".split()
#: Rows of a keyboard.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")

_NEXT = {a + b for row in ROWS for r in (row, row[::-1]) for a, b in zip(r, r[1:])}
_REPEAT = re.compile(r"(.)\1{2,}", re.IGNORECASE | re.DOTALL)
_PLAIN = str.maketrans("430157@$", "aeolstas")
_DATE = re.compile(r"(?:(?:19|20)\d\d)(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_PART = r"(?:[A-Za-z]{1,20}\d{0,4}|\d{1,8})"  # of an address; random characters seldom keep to it
_SLUG = rf"{_PART}(?:[-_.~+]{_PART}(?![A-Za-z\d]))*"
#: Forms that aren't secret, with the guesses that each costs.
FORMS = (
    (re.compile(rf"(?:(?:https?|ftp|wss?)://|www\.){_SLUG}(?::\d{{1,5}}(?!\d))?(?:/{_SLUG}(?![A-Za-z\d]))*/?"), 1e4),  # web address
    (re.compile(r"[?&#][A-Za-z][\w.-]{0,39}="), 10),  # name of a parameter in it
    (re.compile(rf"{_SLUG}@{_PART}(?:[-.]{_PART})*\.[A-Za-z]{{2,10}}(?![A-Za-z\d])"), 1e4),  # e-mail address
    (re.compile(rf"(?:[A-Za-z]:|~|\.\.?)?(?:[/\\]\.?{_SLUG}(?![A-Za-z\d])){{2,}}[/\\]?"), 1e4),  # file path
    (re.compile(r"(?:\d{4}-?\d\d-?\d\d[T_])?\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?(?:Z|[+-]\d\d:?\d\d)?"), 1e5),  # time
    (re.compile(r"(?i:your|my|the|some|enter|insert|replace|example|sample|dummy)(?:[-_.][A-Za-z]{1,20}(?![A-Za-z\d]))+"), 100),  # placeholder
    (re.compile(r"\$\{[A-Za-z_][\w.]*\}|\{\{[A-Za-z_][\w.]*\}\}|(?:process\.env|os\.environ)\b[\w.]*"), 100),  # name of a variable
)
#: Words of the documents in the dictionary at most; it is sent to all tasks, in about two megabytes.
MOST_WORDS = 200_000


def _alphabet(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 1000)


def _period(value: str) -> int:
    """Length of the part whose copies fill ``value`` (its own length, if there are none)."""
    return (value + value).find(value, 1)


def guesser(words: Sequence[str] = ()) -> Callable[..., float]:
    """A guess cost whose dictionary has ``words``, most frequent first, after WORDS."""
    rank_of = {w: i for i, w in enumerate(dict.fromkeys([*WORDS, *words]), 1)}
    longest = max(map(len, rank_of))

    def spans(value: str, start: int) -> Iterator[tuple[int, float]]:
        """End and guesses of each known form that begins at ``start``."""
        first, fresh = value[start], start == 0 or not value[start - 1].isalnum()
        near = value[start:start + longest].lower()
        plain = near.translate(_PLAIN)
        for size in range(3, len(plain) + 1):
            if not plain[size - 1].isalpha():
                break
            if rank := rank_of.get(plain[:size]):
                yield start + size, rank * (4 if value[start:start + size] != plain[:size] else 1) + 1
        if first.isdigit() and (m := _DATE.match(value, start)):
            yield m.end(), 365 * 120
        if fresh or not first.isalnum():
            for form, guesses in FORMS:
                if m := form.match(value, start):
                    yield m.end(), guesses
        if near[:1] == near[1:2] and (m := _REPEAT.match(value, start)):
            yield m.end(), 40 * (m.end() - start)
        end = start + 1
        while value[end - 1:end + 1].lower() in _NEXT:
            end += 1
        if end - start >= 3:
            yield end, 80 * (end - start)

    def cost(value: str, enough: float = math.inf) -> float:
        """Base-10 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

        Costs of ``enough`` or more aren't told apart: they are returned as ``enough``.
        """
        best, todo = {0: 0.0}, [0]
        while todo:  # in the order of the text, so that a place's cost is final when its turn comes
            start = heapq.heappop(todo)
            if start == len(value):
                break
            ways = [(start + 1, _alphabet(value[start])), *((end, math.log10(n)) for end, n in spans(value, start))]
            for end, more in ways:
                total = best[start] + more
                if total < enough:
                    if end not in best:
                        heapq.heappush(todo, end)
                    best[end] = min(total, best.get(end, math.inf))
        found = best.get(len(value), enough)
        if found > 2 and (period := _period(value)) < len(value):
            # copies that fill the value cost the first one and their number
            found = min(found, cost(value[:period], enough) + math.log10(len(value) // period))
        return found

    return cost


guess_cost = guesser()


def common_words(documents: DataFrame, most: int = MOST_WORDS) -> list[str]:
    """The words that the most documents have, lower-cased, most frequent first.

    A word is a run of three to 24 letters that no digit or underscore touches, in two documents at least.
    There are at most ``most``; words as frequent as the first one beyond are left out too.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\p{L}\p{N}_])\p{L}{3,24}(?![\p{L}\p{N}_])"), F.lit(0)))
    counts = written(documents.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "words")
    least, total = 2, 0
    for n, words in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        total += words
        if total > most:
            least = n + 1
            break
    return [r.word for r in sorted(counts.where(F.col("n") >= least).collect(), key=lambda r: (-r.n, r.word))]


def secret_spans(text: str, cost: Callable[..., float] = guess_cost) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, by start and then in the order of KINDS."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    starts, ends = [], []  # stretches that the fixed patterns cover
    for a, b, _ in sorted(found):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    end = period = 0  # of the value looked at last
    for m in CONTEXT.finditer(text):
        start = m.end()
        if start >= end:
            end, period = _END.search(text, start).start(), 0
        elif period < 0:
            continue  # this value is a secret already
        before = bisect_right(starts, end - 1) - 1
        if end - start < 6 or before >= 0 and ends[before] > start:
            continue
        if period and (end - start) % period == 0:
            continue  # fewer copies of the same cheap part
        value = text[start:end]
        if cost(value, LEAST_LOG10_GUESSES) >= LEAST_LOG10_GUESSES:
            found.append((start, end, "guess"))
            period = -1
        else:
            period = _period(value)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


_ANY = rf"(?i)(?:{_NAMES})[\"']? *[:=]|bearer |AKIA|[0-9a-f]{{24}}"


def find_secrets(documents: DataFrame, words: Sequence[str] | None = None) -> DataFrame:
    """Secrets of each document as ``secrets``: an array of kind, start and end (code points, end exclusive).

    Takes ``doc_id`` and ``text``; other columns are ignored. ``words`` are the dictionary, most frequent
    first; by default the ``common_words`` of the documents. One row per row; a null or
    empty text has an empty array. An empty table gives no rows.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(common_words(documents) if words is None else list(words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = guesser(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                may = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
                spans = [secret_spans(texts[i].as_py(), cost) if may[i] else [] for i in range(len(may))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                    [[{"kind": k, "start": a, "end": b} for a, b, k in s] for s in spans],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
