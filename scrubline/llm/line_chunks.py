"""Removal of line passages that repeat across documents.

Two kinds of line groups are looked up over all documents.  Chunks end where the
hash of the last ``WINDOW`` lines has a given remainder, and a long line is a chunk
of its own, so a passage is cut alike wherever it stands.  Runs begin or end at
every line and are just long enough for ``PASSAGE_WORDS`` words; together they cover
every line of a repeated passage of that many words, so such a passage goes whole,
and chunks catch shorter ones.  The first occurrence of a group stays, by ``doc_id``
and place; the lines of later ones go.  A line is only removed for an earlier copy,
so one copy of it always stays.

Everything is DataFrame operations.  Groups are made inside the row and looked up by
a digest, so no text is shuffled to find the repeated ones.  Groups of a document that
continue each other in the same earlier one are then joined into a passage, and only
passages whose bytes equal the earlier ones are removed.

Defined cases: a NULL text stays NULL and an empty one empty; lines end at ``\\n``
only, and what stays is joined by it unchanged; a text that loses all its lines
becomes empty; rows repeated in full are one document and stay or change alike;
words are what white space separates; an empty table gives an empty result.  Other
columns pass through, except one named ``removed_lines``, which is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubline.llm.source_mix import text_words
from scrubline.session import cut_lineage

# Lines that decide on a boundary, and one in how many places is one.
WINDOW, SPACING = 2, 3
# A line of at least this many characters is a chunk of its own, and may be removed.
LONG_LINE = 200
# A repeated passage of whole lines with this many words is removed whole.
PASSAGE_WORDS = 50
# Bytes of the digest by which groups are looked up.
DIGEST_BYTES = 16


def _hold(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once for each row.

    A plain column would be put into the lambdas that use it, and computed again
    for every element; the optimizer doesn't move expressions past a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _span(first: Column, last: Column) -> Column:
    """Two line numbers as one, which sorts by the first."""
    return F.shiftleft(first.cast("long"), 32) + last


def _with_groups(df: DataFrame, text: Column, digest_bytes: int) -> DataFrame:
    """``df`` with ``_groups``: the span and digest of every chunk and run of ``text``."""
    lines = _hold(df, "_lines", F.split(text, "\n"))
    hashes = lambda x: F.struct(F.xxhash64(x).alias("h"), (F.length(x) >= LONG_LINE).alias("long"), F.sha2(x.cast("binary"), 256).alias("digest"))
    hashed = _hold(lines, "_hashes", F.transform("_lines", hashes))
    at = lambda i: F.get("_hashes", i)

    def begins(i: Column) -> Column:
        recent = F.xxhash64(*[at(i - k)["h"] for k in range(1, WINDOW + 1)])
        return (i == 0) | at(i)["long"] | at(i - 1)["long"] | (F.pmod(recent, F.lit(SPACING)) == 0)

    starts = F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), begins)
    placed = _hold(hashed, "_starts", F.when(F.col("_lines").isNotNull(), starts))

    def chunk(start: Column, k: Column) -> Column:
        last = F.coalesce(F.get("_starts", k + 1), F.size("_lines")) - 1
        return F.when((last > start) | at(start)["long"], _span(start, last))

    # The line of every word, and the places where a line's words begin or the text ends.
    words = F.flatten(F.transform("_lines", lambda x, i: F.array_repeat(i, text_words(x).cast("int"))))
    worded = _hold(placed, "_words", words)
    line = lambda k: F.get("_words", k)
    edges = F.filter(F.sequence(F.lit(0), F.size("_words")), lambda k: ~line(k).eqNullSafe(line(k - 1)))
    onward = F.transform(edges, lambda k: _span(line(k), line(k + PASSAGE_WORDS - 1)))
    back = F.transform(edges, lambda k: _span(line(k - PASSAGE_WORDS), line(k - 1)))
    spans = F.array_distinct(F.array_compact(F.concat(F.transform("_starts", chunk), onward, back)))
    spanned = _hold(worded, "_spans", spans)

    def group(span: Column) -> Column:
        first, last = _lines_of(span)
        digests = F.transform(F.slice("_hashes", first + 1, last - first + 1), lambda x: x["digest"])
        digest = F.unhex(F.substring(F.sha2(F.array_join(digests, "").cast("binary"), 256), 1, 2 * digest_bytes))
        return F.struct(span.alias("span"), digest.alias("digest"))

    return spanned.withColumn("_groups", F.transform("_spans", group)).drop("_lines", "_hashes", "_starts", "_words", "_spans")


def _lines_of(span: Column) -> tuple[Column, Column]:
    return F.shiftright(span, 32).cast("int"), span.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _join(df: DataFrame, other: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """A join whose other side grows with the corpus: both sides are shuffled and sorted at every size."""
    return df.join(other.hint("merge"), on, how)


def repeated_groups(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """Later occurrences of chunks and runs: ``_doc`` and ``_span``, and where the first one stands."""
    every = _with_groups(docs.select("doc_id", "text", _key().alias("_doc")), F.col("text"), digest_bytes)
    groups = every.select("doc_id", "_doc", F.explode("_groups").alias("g")).select("doc_id", "_doc", "g.span", "g.digest")
    groups = cut_lineage(groups)
    often = cut_lineage(groups.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    found = cut_lineage(_join(groups, often, ["digest"]))
    firsts = cut_lineage(found.groupBy("digest").agg(F.min(F.struct("doc_id", "_doc", "span")).alias("first")))
    later = _join(found, firsts, ["digest"]).where((F.col("_doc") != F.col("first._doc")) | (F.col("span") != F.col("first.span")))
    return later.select("_doc", F.col("span").alias("_span"), F.col("first._doc").alias("_first"), F.col("first.span").alias("_first_span"))


def _passages(later: DataFrame) -> DataFrame:
    """Groups that overlap or continue each other, here and in the earlier document, as one: lines ``_from`` to ``_to``."""
    (begin, end), (origin, _) = _lines_of(F.col("_span")), _lines_of(F.col("_first_span"))
    placed = later.select("_doc", "_first", (begin - origin).alias("_shift"), begin.alias("_from"), end.alias("_to"))
    alike = Window.partitionBy("_doc", "_first", "_shift").orderBy("_from", "_to")
    reached = F.max("_to").over(alike.rowsBetween(Window.unboundedPreceding, -1))
    gaps = placed.withColumn("_gap", F.coalesce(F.col("_from") > reached + 1, F.lit(False)).cast("int"))
    numbered = gaps.withColumn("_passage", F.sum("_gap").over(alike.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_doc", "_first", "_shift", "_passage").agg(F.min("_from").alias("_from"), F.max("_to").alias("_to")).drop("_passage")


def repeated_passages(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """``_doc`` and ``_spans``, the lines (array) that stand byte by byte in an earlier place."""
    passages = cut_lineage(_passages(repeated_groups(docs, digest_bytes)))
    texts = docs.select(_key().alias("_doc"), "text")
    # The last lines of the text up to the passage's end.
    cut = F.expr("substring_index(substring_index(text, '\n', _to + 1), '\n', _from - _to - 1)")
    place = ["_first", "_at", "_length"]
    placed = passages.withColumn("_at", F.col("_from") - F.col("_shift")).withColumn("_length", F.col("_to") - F.col("_from"))
    here = _join(texts, placed, ["_doc"]).select("_doc", "_from", "_to", *place, cut.alias("_bytes"))
    wanted = placed.select(*place).distinct().select("*", F.col("_first").alias("_doc"), F.col("_at").alias("_from"), (F.col("_at") + F.col("_length")).alias("_to"))
    there = _join(texts, wanted, ["_doc"]).select(*place, cut.alias("_bytes"))
    equal = _join(here, there, [*place, "_bytes"], "left_semi")
    return equal.groupBy("_doc").agg(F.collect_set(_span(F.col("_from"), F.col("_to"))).alias("_spans"))


def without_repeated_chunks(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and ``removed_lines``, how many lines went."""
    removed = cut_lineage(repeated_passages(docs, digest_bytes))
    # The row travels once, as one column, so that no name in it can clash; it is cut into lines where it arrives.
    rows = docs.select(F.struct("*").alias("_row"), _key().alias("_doc"))
    joined = _join(rows, removed, ["_doc"], "left")
    lines = _hold(joined, "_lines", F.when(F.col("_spans").isNotNull(), F.split("_row.text", "\n")))
    gone = F.flatten(F.transform("_spans", lambda s: F.sequence(*_lines_of(s))))
    stays = _hold(lines, "_stays", F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone))
    text = F.when(F.col("_spans").isNull(), F.col("_row.text")).otherwise(F.array_join(F.transform("_stays", lambda i: F.get("_lines", i)), "\n"))
    count = F.when(F.col("_spans").isNull(), 0).otherwise(F.size("_lines") - F.size("_stays"))
    done = stays.select("_row", text.alias("_text"), count.alias("_count"))
    kept = [F.col("_text" if c == "text" else f"_row.`{c}`").alias(c) for c in docs.columns if c != "removed_lines"]
    return done.select(*kept, F.col("_count").alias("removed_lines"))
