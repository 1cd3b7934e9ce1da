"""Delete repeated runs of lines, found with a suffix array over lines.

Every document is a sequence of line hashes. Prefix doubling ranks all
suffixes by their first 1, 2, 4, ... lines: a pair of ranks of one round is the
rank of the next. Suffixes of equal rank are an interval of the suffix array
whose common prefix has at least that many lines. Two ranks that overlap name a
run of any length in between, so a run of lines is looked up among all others
by its first and last power of two.

A repeated run counts from ``min_words`` words on. It is covered by shortest
runs of that many words, one starting or ending at each of its lines; so only
these are looked up, and doubling ends at their length. The first copy stays,
and the lines of all later ones are deleted. Lines that occur only once take no
part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import BLANK_RUN, BLANKS
from strata.llm.store import saved

MIN_WORDS = 10

_KEY = ["k1", "k2"]


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Adds a 128-bit key of id and text: rows equal in both are one document."""
    return docs.withColumns({"k1": F.xxhash64(F.lit(1), id_col, text_col), "k2": F.xxhash64(F.lit(2), text_col, id_col)})


def _repeated(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All lines with a word that occur more than once, with their places among such lines of the document."""
    trimmed = F.transform(F.split(text_col, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)))
    numbered = F.transform(trimmed, lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("hash"), F.when(x == "", 0).otherwise(F.size(F.split(x, BLANK_RUN))).alias("words")))
    lines = _keyed(docs, id_col, text_col).select(*_KEY, F.col(id_col).alias("id"), F.posexplode(F.filter(numbered, lambda x: x["words"] > 0)).alias("pos", "x"))
    lines = saved(lines.select(*_KEY, "id", "pos", "x.*"), "lines")
    twice = lines.groupBy("hash").count().where("count > 1").select("hash")
    return lines.join(twice, "hash", "left_semi").dropDuplicates([*_KEY, "pos"])


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line the shortest runs of ``min_words`` words that start or end there, as ``pos`` and ``length``."""
    doc = Window.partitionBy(*_KEY)
    islands = lines.withColumn("island", F.col("pos") - F.row_number().over(doc.orderBy("pos")))
    island = Window.partitionBy(*_KEY, "island")
    counted = islands.withColumn("upto", F.sum("words").over(island.orderBy("pos"))).withColumn("before", F.col("upto") - F.col("words"))
    sized = counted.select(
        *_KEY, "id", "pos", "upto", "before",
        F.max("upto").over(island).alias("all"),
        F.count("*").over(island.orderBy("before").rangeBetween(0, min_words - 1)).alias("ahead"),
        F.count("*").over(island.orderBy("upto").rangeBetween(1 - min_words, 0)).alias("back"),
    )
    ahead = sized.where(F.col("all") - F.col("before") >= min_words).select(*_KEY, "id", "pos", F.col("ahead").alias("length"))
    back = sized.where(F.col("upto") >= min_words).select(*_KEY, "id", (F.col("pos") - F.col("back") + 1).cast("int").alias("pos"), F.col("back").alias("length"))
    return ahead.union(back).distinct().withColumn("level", F.floor(F.log2("length")).cast("int"))


def _ranks(lines: DataFrame, levels: int) -> DataFrame:
    """Rank of the suffix at each line by its first ``2 ** level`` lines, for all levels up to ``levels``.

    Prefixes that occur once are left out: no longer one can repeat.
    """
    now = lines.select(*_KEY, "pos", F.col("hash").alias("rank"))
    out = [now.withColumn("level", F.lit(0))]
    for level in range(1, levels + 1):
        later = now.select(*_KEY, (F.col("pos") - 2 ** (level - 1)).alias("pos"), F.col("rank").alias("next"))
        pairs = now.join(later, [*_KEY, "pos"])
        names = pairs.groupBy("rank", "next").count().where("count > 1").select("rank", "next").orderBy("rank", "next")
        names = saved(names.withColumn("name", F.monotonically_increasing_id()), "ranks")
        now = saved(pairs.join(names, ["rank", "next"]).select(*_KEY, "pos", F.col("name").alias("rank")), "suffixes")
        out.append(now.withColumn("level", F.lit(level)))
    return reduce(DataFrame.union, out)


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Documents with lines to delete: their key ``k1``, ``k2`` and ``removed``, the sorted line numbers from 0."""
    lines = saved(_repeated(docs, id_col, text_col), "repeated")
    runs = saved(_shortest_runs(lines, min_words), "runs")
    levels = runs.agg(F.max("level")).first()[0] or 0
    ranks = _ranks(lines, levels)
    end = (F.col("pos") + F.col("length") - F.pow(F.lit(2), F.col("level"))).cast("int")
    named = (
        runs.withColumn("end", end)
        .join(ranks.withColumnRenamed("rank", "head"), [*_KEY, "pos", "level"])
        .join(ranks.select(*_KEY, F.col("pos").alias("end"), "level", F.col("rank").alias("tail")), [*_KEY, "end", "level"])
    )
    named = saved(named.select(*_KEY, "id", "pos", "length", "head", "tail"), "named")
    place = F.struct("id", *_KEY, "pos")
    firsts = named.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = named.join(firsts, ["length", "head", "tail"]).where(place != F.col("first"))
    places = later.select(*_KEY, F.explode(F.sequence("pos", (F.col("pos") + F.col("length") - 1).cast("int"))).alias("pos")).distinct()
    return places.join(lines.select(*_KEY, "pos", "line"), [*_KEY, "pos"]).groupBy(*_KEY).agg(F.sort_array(F.collect_list("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, their texts without later copies of line runs, and ``removed_lines``.

    A run of lines of at least ``min_words`` words together that occurs again
    later, in the same document or in one with a higher id, is deleted there.
    Lines are compared without the white space around them; lines without a
    word are skipped in comparison and stay. ``removed_lines`` has the numbers
    of the deleted lines from 0.

    NULL texts stay NULL and empty ones empty. Rows equal in id and text are
    one document and all get the same result; NULL ids come first. An empty
    table gives no rows. A column named ``removed_lines`` is replaced.
    """
    found = saved(repeated_lines(docs, id_col=id_col, text_col=text_col, min_words=min_words), "removed")
    keyed = _keyed(docs.select(F.struct(*docs.columns).alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_id", "_text")
    joined = keyed.join(found, _KEY, "left")
    lines = F.split("_text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("_text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return joined.withColumn("_lines", F.when(F.col("removed").isNotNull(), lines)).select(*columns, F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"))
