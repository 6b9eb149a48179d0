"""Personal data in texts, and the words that would still give it away once it is masked.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
Each different one is an entity to protect.  Words around it can reveal it too,
when they hardly occur elsewhere: the corpus tells how often a term stands near
an entity and how often it stands anywhere.  Measured in information, the term's
mutual information with the entity, divided by the entity's own, is the part of
the entity that the term discloses.  Terms above one threshold are replaced by a
more general description, those above a higher one are removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidelog.llm.rows import add_columns, arrow_schema, record_batch, written
from tidelog.operators.hints import broadcast_if_small

#: Kinds of personal data, in the order in which they are reported; terms come after them.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Characters of an address before its ``@``.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")

# The look-behind keeps a match from starting inside a number, which would take quadratic time in long ones.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Words on each side of an entity that count as near it.
REACH = 10

#: Different words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000

#: Bits of the filter that tells which words to count: 16 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 27
#: Bits in one row of Spark's bitmaps.
BITMAP_BITS = 1 << 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses ``name@host.domain``, from left to right."""
    end, at = 0, text.find("@")
    while at >= 0:
        # What stands before the sign is read backwards, so that no character is looked at twice.
        start = end + len(text[end:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        end = match.end() if match else at + 1
        at = text.find("@", end)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind and then from left to right."""
    found = [("email", *span) for span in emails(text)]
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = NOT_DIGITS.sub("", match[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def surroundings(text: str, found: list[tuple[str, int, int]]) -> list[dict]:
    """Each word near an entity once, with a hash of the words around that entity.

    Words that belong to personal data themselves are left out.
    """
    covered = sorted((start, end) for _, start, end in found)
    words, i = [], 0
    reach = 0
    for match in WORD.finditer(text):
        while i < len(covered) and covered[i][0] < match.end():
            reach = max(reach, covered[i][1])
            i += 1
        if match.start() >= reach:
            words.append((match.start(), match.end(), match[0].lower()))
    starts = [word[0] for word in words]
    near: dict[tuple[str, int], dict] = {}
    for kind, start, end in found:
        value = text[start:end].lower() if kind in ("email", "ip") else NOT_DIGITS.sub("", text[start:end])
        entity = f"{kind}:{value}"
        around = words[max(0, bisect_left(starts, start) - REACH) : bisect_left(starts, end) + REACH]
        context = xxh64_intdigest(" ".join([word for _, _, word in around])) >> 1
        for first, last, word in around:
            near.setdefault((entity, first), {"entity": entity, "term": word, "start": first, "end": last, "context": context})
    return list(near.values())


def count_terms(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(term, everywhere): how often words stand in all texts, for those whose hash has its bit set in ``wanted``.

    The row whose term is null counts all words.
    """
    ddl = "term string, everywhere long"
    schema = arrow_schema(ddl)
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def hand_on(counts: Counter) -> pa.RecordBatch:
        terms: Counter = Counter({None: counts.total()})
        for word, count in counts.items():
            term = word.lower()
            bit = xxh64_intdigest(term.encode(), 42) % FILTER_BITS
            if shared.value[bit >> 3] >> (bit & 7) & 1:
                terms[term] += count
        return record_batch(schema, [list(terms), list(terms.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield hand_on(counts)
                    counts = Counter()
        yield hand_on(counts)

    return texts.mapInArrow(run, ddl).groupBy("term").agg(F.sum("everywhere").alias("everywhere"))


def term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of the terms' hashes set."""
    # The remainder by a power of two is the same for signed and unsigned hashes.
    bit = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS))
    rows = terms.groupBy((bit - bit % BITMAP_BITS).alias("first")).agg(
        F.bitmap_construct_agg(bit % BITMAP_BITS).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["first"] // 8 : (row["first"] + BITMAP_BITS) // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def disclosing_terms(near: DataFrame, texts: DataFrame, threshold: float, least_contexts: int) -> DataFrame:
    """(entity, term, disclosure) of terms that disclose an entity by at least ``threshold``.

    ``near`` lists words near entities.  A term has to stand near the entity in
    ``least_contexts`` different surroundings; copies of a text are no evidence.
    """
    once = near.groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("times"))
    pairs = once.groupBy("entity", "term").agg(F.sum("times").alias("together"), F.count(F.lit(1)).alias("contexts"))
    pairs = written(pairs, "private-pairs")
    likely = pairs.where(F.col("contexts") >= least_contexts)
    everywhere = written(count_terms(texts, term_filter(likely)), "private-terms")
    reach = broadcast_if_small(pairs.groupBy("entity").agg(F.sum("together").alias("words")))
    size = everywhere.where(F.col("term").isNull()).agg(F.sum("everywhere")).first()[0] or 1
    own = -F.log(F.least(F.col("words") / F.lit(size), F.lit(0.5)))
    disclosed = 1 + F.log(F.least(F.col("together") / F.col("everywhere"), F.lit(1.0))) / own
    return (
        likely.join(everywhere, "term")
        .join(reach, "entity")
        .select("entity", "term", disclosed.alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def find_disclosures(
    docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95, least_contexts: int = 2
) -> DataFrame:
    """Personal data of every (doc_id, text) and the terms near it that disclose it.

    Returned are doc_id, ``text_key`` (a hash of the text), ``base`` and ``terms``:
    lists of (kind, start, end) in code points, by kind and start, with
    ``remove`` telling terms to remove from those to generalise.  Every row gets a
    result; null and empty texts have none of either.  Other columns are ignored.
    """
    span = "array<struct<kind string, start int, end int>>"
    context = "array<struct<entity string, term string, start int, end int, context long>>"

    def start():
        def each(text):
            found = personal_data(text) if text else []
            spans = [{"kind": kind, "start": start, "end": end} for kind, start, end in found]
            return spans, surroundings(text, found) if found else []

        return each

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = add_columns(texts, F.col("text"), f"base {span}, near {context}", start).drop("text")
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "private-data")
    near = found.select("row", F.inline("near"))
    disclosing = broadcast_if_small(disclosing_terms(near, texts.select("text"), generalise_at, least_contexts))
    mark = F.struct(F.lit(TERM).alias("kind"), "start", "end", (F.col("disclosure") >= remove_at).alias("remove"))
    marks = (
        near.join(disclosing, ["entity", "term"])
        .groupBy("row", "start", "end")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(mark)).alias("terms"))
    )
    none = F.array().cast("array<struct<kind string, start int, end int, remove boolean>>")
    return found.drop("near").join(marks, "row", "left").select(
        "doc_id", "text_key", "base", F.coalesce("terms", none).alias("terms")
    )


def span_text(spans: str):
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def general_form(term: str) -> str:
    """What a generalised term becomes: only whether it was a number, a name or another word."""
    return "[number]" if term.isdigit() else "[name]" if term[0].isupper() else "[word]"


def sanitise_texts(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Texts of (doc_id, text) with personal data masked by kind, and disclosing terms generalised or removed."""
    key = F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.xxhash64("text"))
    known = disclosures.select(
        F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text_key").alias("key"), "base", "terms"
    ).dropDuplicates(["key"])
    joined = docs.select("doc_id", "text", key.alias("key")).join(known, "key", "left").drop("key")

    def start():
        def each(row):
            text, kept, end = row["text"], [], 0
            if text is None:
                return (None,)
            marks = [(s["start"], s["end"], f"[{s['kind']}]") for s in row["base"] or []]
            marks += [
                (s["start"], s["end"], "" if s["remove"] else general_form(text[s["start"] : s["end"]]))
                for s in row["terms"] or []
            ]
            for first, last, instead in sorted(marks):
                if first >= end:
                    kept += [text[end:first], instead]
                end = max(end, last)
            return ("".join([*kept, text[end:]]),)

        return each

    return add_columns(joined, F.struct("text", "base", "terms"), "clean_text string", start).select("doc_id", "clean_text")
