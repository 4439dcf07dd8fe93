"""Remove repeated and nearly repeated lines from documents, with DataFrame functions only.

The first place where a line stands keeps it. Later copies go, and so does a
line that a few inserted, deleted or replaced characters turn into an earlier
one: one for every ten characters of the shorter line, and ten at most, which
covers a changed word or date.

Such lines are found by segments. Where k edits are allowed, a line is cut into
k + 1 segments, one of which the edits leave whole. Each line looks for the
segments of equally long and shorter lines in its own text, at all places to
which the edits can have moved them. There are over a hundred such places in a
line, so each is first looked up in a bitmap of all segments, and only those
that may hold one are sent on. Lines that share a segment are compared by their
edit distance, and the search moves the text of hardly any others.
"""

from __future__ import annotations

import posixpath
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrend.sources.storage import work_dir

#: Most edits between two lines; shorter ones may differ by a tenth of their length.
EDITS = 10
#: Shorter lines go only where they repeat exactly: a few words can be nearly equal by chance.
SHORTEST = 30
#: A line's place as one number: (doc_id * TEXTS + mark of the whole text) * PLACES + position.
TEXTS, PLACES = 1 << 30, 1 << 31
#: Segments in one bitmap, about, and its bits for each. Every task holds one bitmap, of some 100 MB at most.
SEGMENTS, BITS_EACH = 1 << 25, 16
#: Where a hash stands in its block of a bitmap.
WORD = "shiftrightunsigned(bucket, 61)"
BITS = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(bucket, {at}) & 63 AS int))" for at in (55, 49, 43))



def edit_distance(left: str, right: str, most: int) -> Column:
    """Edit distance of two text columns where it is at most ``most``, else ``most`` + 1."""
    return F.expr(f"coalesce(nullif(levenshtein({left}, {right}, {most}), -1), {most + 1})")


def mark() -> Column:
    """Tells apart different texts under one doc_id."""
    return F.pmod(F.xxhash64("text"), F.lit(TEXTS))


def split_lines(docs: DataFrame) -> DataFrame:
    """doc_id, mark of its text, position, line and its id for every line that is not blank."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", mark().alias("mark"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    return lines.where(F.col("line").rlike(r"\S")).select("doc_id", "mark", "position", "line", F.xxhash64("line", F.hash("line")).alias("id"))


def lowest(size: str) -> str:
    """Least length of the group that a length belongs to. A group's lines are cut at the same places."""
    return f"cast({size} - {size} % {group_width(size)} AS int)"


def group_width(size: str) -> str:
    return f"if({size} < 200, 10, shiftleft(10, char_length(bin({size} div 100)) - 1))"


def segment(shift: str) -> str:
    """Hash of segment i of a line, moved by so many characters, with the group that it is cut for. The start of a long one will do."""
    return f"xxhash64(low, i, substring(code, (i * width + {shift}) * 4 + 1, least(width, 20) * 4))"


def cut(lines: DataFrame) -> DataFrame:
    """One row per segment i, of the given width, that lines of the group ``low`` are cut into for k edits."""
    sized = lines.withColumn("k", F.expr(f"cast(least(low div 10, {EDITS}) AS int)"))
    return sized.withColumn("width", F.expr("cast(low div (k + 1) AS int)")).withColumn("i", F.expr("explode(sequence(0, k))"))


def indexed(lines: DataFrame, groups: str) -> DataFrame:
    """The segments of each line (id, n, code) as it is cut itself, in the groups that the condition names."""
    return cut(lines.withColumn("low", F.expr(lowest("n"))).where(groups)).select("id", F.expr(segment("0")).alias("bucket"))


def asked(lines: DataFrame, groups: str) -> DataFrame:
    """The places in each line where a whole segment of an equally long or shorter one can stand, but for its own segments.

    Some whole segment i has exactly i edits before it, so at most k - i follow.
    They bound how far it can have moved, given the difference in length.
    """
    shortest = f"greatest({SHORTEST}, n - cast(least(n div 11, {EDITS}) AS int))"
    parts = cut(lines.withColumn("low", F.expr(f"explode(array_distinct(array({lowest('n')}, {lowest(shortest)})))")).where(groups))
    least = f"greatest(-i, greatest(0, n - low - {group_width('low')} + 1) - k + i)"
    most = "least(i, least(k, n - low) + k - i)"
    moved = parts.where(f"{least} <= {most}").withColumn("shift", F.expr(f"explode(sequence({least}, {most}))"))
    return moved.where(f"shift != 0 OR low != {lowest('n')}").select("id", F.expr(segment("shift")).alias("bucket"))


def among(rows: DataFrame, hashes: DataFrame, count: int) -> DataFrame:
    """The rows whose ``bucket`` is one of so many hashes, and about one in a hundred others.

    Each hash sets three bits in one of the eight words of its block. Every task gets all blocks.
    """
    block = F.expr(f"bucket & {(1 << (count * BITS_EACH // 512).bit_length()) - 1}L").alias("block")
    words = ", ".join(f"bit_or(if(word = {w}, bits, 0L))" for w in range(8))
    blocks = hashes.select(block, F.expr(WORD).alias("word"), F.expr(BITS).alias("bits")).groupBy("block").agg(F.expr(f"array({words})").alias("words"))
    found = rows.select("*", block).join(F.broadcast(blocks), "block")
    return found.where(f"(get(words, cast({WORD} AS int)) | {BITS}) = get(words, cast({WORD} AS int))").select(rows.columns)


def passes(firsts: DataFrame) -> list[tuple[str, int]]:
    """Conditions that divide the groups of lengths so that the segments of each part fit in one bitmap, with their number."""
    sizes = firsts.groupBy(F.expr(lowest("n")).alias("low")).agg((F.count("*") * (EDITS + 1)).alias("segments")).orderBy("low").collect()
    parts: list[list] = []
    for low, segments in sizes:
        if not parts or parts[-1][2] + segments > SEGMENTS:
            parts.append([low, low, 0])
        parts[-1][1:] = [low, parts[-1][2] + segments]
    return [(f"low BETWEEN {start} AND {end}", segments) for start, end, segments in parts]


def sharing(lines: DataFrame, groups: str, segments: int) -> DataFrame:
    """Lines that share a segment with another: bucket, id and whether the line is cut there itself (own)."""
    own = indexed(lines, groups)
    moved = among(asked(lines, groups), own.select("bucket"), segments)
    rows = own.withColumn("own", F.lit(True)).unionAll(moved.select("id", "bucket", F.lit(False)))
    bucket = Window.partitionBy("bucket")
    held = rows.repartition("bucket").withColumn("least", F.min("id").over(bucket)).withColumn("most", F.max("id").over(bucket))
    return held.where("least < most").select("bucket", "id", "own").distinct()


def verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of the later line of each pair (id, n, other_id, other_n) that few enough edits separate."""
    pairs = pairs.distinct().checkpoint()
    ids = pairs.select(F.explode(F.array("id", "other_id")).alias("bucket"))
    texts = among(lines.select("id", "line", F.col("id").alias("bucket")), ids, 2 * pairs.count()).groupBy("id").agg(F.any_value("line").alias("line"))
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("other_id"), F.col("line").alias("other_line")), "other_id")
    return both.where(edit_distance("line", "other_line", EDITS) <= F.expr(f"least(least(n, other_n) div 10, {EDITS})")).select("id").distinct()


def near_repeated(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Ids of the lines (id, n, line) that an earlier one nearly equals, given the first place of each (id, n, first).

    Of the earliest lines with its segments, each line is first compared with the
    one that shares most of them. In a large group of near copies this settles
    most, and settled lines need no comparison with other earlier ones.
    """
    coded = lines.select("id", "n", F.encode("line", "UTF-32").alias("code"))
    shared = [sharing(coded, *part).checkpoint() for part in passes(firsts)]
    if not shared:
        return firsts.select("id")
    placed = reduce(DataFrame.unionAll, shared).join(firsts, "id").checkpoint()
    fits = f"first > other_first AND abs(n - other_n) <= least(least(n, other_n) div 10, {EDITS})"
    pair = ["id", "n", "other_id", "other_n"]
    heads = placed.where("own").groupBy("bucket").agg(F.min(F.struct("first", "id", "n")).alias("head"))
    heads = heads.select("bucket", F.col("head.first").alias("other_first"), F.col("head.id").alias("other_id"), F.col("head.n").alias("other_n"))
    shares = placed.join(heads, "bucket").where(fits).groupBy(pair).count()
    closest = shares.groupBy("id", "n").agg(F.max(F.struct("count", "other_id", "other_n")).alias("head"))
    settled = verified(closest.select("id", "n", "head.other_id", "head.other_n"), lines).checkpoint()

    left = placed.join(settled, "id", "left_anti")
    others = placed.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("id", "n", "first", "own")])
    return settled.unionAll(verified(left.join(others, "bucket").where(f"{fits} AND (own OR other_own)").select(pair), lines))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, mark of the text and position of every line that an earlier one repeats exactly or nearly."""
    work_dir(docs.sparkSession)
    lines = split_lines(docs).withColumn("n", F.char_length("line"))
    place = (F.col("doc_id").cast("decimal(38,0)") * TEXTS + F.col("mark")) * PLACES + F.col("position")
    firsts = lines.groupBy("id", "n").agg(F.min(place).alias("first"), F.count("*").alias("copies")).checkpoint()
    long = f"n >= {SHORTEST}"
    # Most copies can be left out by their place.
    once = among(lines.where(long).withColumn("bucket", F.xxhash64(place)), firsts.select(F.xxhash64("first").alias("bucket")), firsts.count())
    near = near_repeated(once.select("id", "n", "line"), firsts.where(long).select("id", "n", "first"))
    known = firsts.where("copies > 1").select("id", "first").join(near.withColumn("near", F.lit(True)), "id", "full")
    return lines.join(known, "id").where(F.col("near").isNotNull() | (place != F.col("first"))).select("doc_id", "mark", "position")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; every row and all other columns stay as they are.

    A document whose lines all stand earlier keeps an empty text, NULL stays
    NULL, and a row without a doc_id is left alone. ``doc_id`` must be an
    integer; n_chars, where there is one, follows the text. Rows with one doc_id
    but different texts are documents of their own. A row that is repeated exactly
    counts as one document, and each copy keeps the same lines.
    """
    path = posixpath.join(work_dir(docs.sparkSession), f"repeated-lines-{uuid.uuid4().hex}")
    repeated_lines(docs).groupBy("doc_id", "mark").agg(F.collect_set("position").alias("gone")).write.parquet(path)
    # Read from a file, whose size is known, a short list is sent to the documents and not they to it.
    gone = docs.sparkSession.read.parquet(path)
    # The row travels in a column of its own, so no name in it can clash.
    marked = docs.select(F.struct("*").alias("row"), "doc_id", mark().alias("mark")).join(gone, ["doc_id", "mark"], "left")
    kept = "transform(array(split(row.text, '\\n')), rows -> array_join(transform(array_except(sequence(0, size(rows) - 1), gone), i -> rows[i]), '\\n'))[0]"
    cleaned = marked.withColumn("text", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.expr(kept)))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("gone").isNull(), F.col("row")["n_chars"]).otherwise(F.char_length("text"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
