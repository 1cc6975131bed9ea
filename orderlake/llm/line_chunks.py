"""Removal of passages of several lines that stand elsewhere in a corpus too.

A rolling hash over the hashes of each two neighbouring lines (blank ones don't count) is looked up in the whole
corpus. It chooses the chunk boundaries: a chunk ends where the rolling hash doesn't repeat, or where its first
place in the corpus no longer follows that of the hash before. So boundaries depend on content alone and a shared
passage is cut out from its first line to its last, wherever it stands and however short it is.

Each chunk is compared as text with the passage that it repeats, and then removed. Lines that are themselves the
first place of a repeated rolling hash always stay, so what is removed still stands whole elsewhere. Single lines
stay too. Only hashes and places of lines are shuffled for all documents, texts only for those with a repetition.

All work is done by DataFrame expressions. First places go by document key, then text and line. Null and empty
texts and rows without a key stay as they are. Repeated rows count as one document. An empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.key_bits import marked
from orderlake.session import new_work_dir

ROW = ["doc_id", "content"]


def once(value: Column, use) -> Column:
    """Apply ``use`` to a value that is computed one time per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def written(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def rolling_hashes(text: Column) -> Column:
    """Hash of each two neighbouring lines with text, from the hashes of the lines."""
    lines = F.filter(F.split(text, "\n", -1), written)
    return once(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: F.transform(
        F.slice(hashes, 2, F.size(hashes)), lambda second, k: F.xxhash64(F.get(hashes, k), second)))


def repetitions(rows: DataFrame) -> DataFrame:
    """(doc_id, content, k, first): rolling hashes that repeat, by the number of their first line, with their first place."""
    rolled = rows.where(F.col("doc_id").isNotNull() & F.col("text").contains("\n")).select(
        *ROW, F.posexplode(rolling_hashes(F.col("text"))).alias("k", "rolled"))
    first = rolled.groupBy("rolled").agg(F.min(F.struct(*ROW, "k")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return rolled.join(first, "rolled").select(*ROW, "k", "first")


def repeated_chunks(found: DataFrame) -> DataFrame:
    """(doc_id, content, start, lines, source): runs of lines that stand in the same order at ``source``."""
    in_order = Window.partitionBy(*ROW).orderBy("k")
    same_row = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.content") == F.col("content"))
    # a line that repeats at once is no passage that overlaps its own first place
    later = found.where(~(same_row & (F.col("k") <= F.col("first.k") + 1)))
    before, step = F.lag("first").over(in_order), F.col("k") - F.lag("k").over(in_order)
    follows = (step <= 1) & (before["doc_id"] == F.col("first.doc_id")) & (before["content"] == F.col("first.content")) & (
        before["k"] + step == F.col("first.k"))
    chunks = later.withColumn("opens", F.when(follows, 0).otherwise(1)).withColumn("chunk", F.sum("opens").over(in_order))
    return chunks.groupBy(*ROW, "chunk").agg(
        F.min("k").alias("start"), (F.max("k") - F.min("k") + 2).alias("lines"), F.min("first").alias("source")).drop("chunk")


def verified(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """The chunks whose text equals that of the passage they repeat; each passage is read once."""
    folder = new_work_dir(rows.sparkSession, "line-chunks")
    wanted = chunks.select(*ROW, "start", "lines", "source").unionByName(
        chunks.select("source.doc_id", "source.content", F.col("source.k").alias("start"), "lines").distinct(), allowMissingColumns=True)
    passage = F.array_join(F.slice(F.filter(F.split("text", "\n", -1), written), F.col("start") + 1, F.col("lines")), "\n")
    rows.select(*ROW, "text").dropDuplicates(ROW).join(wanted, ROW).select(*ROW, "start", "lines", "source", passage.alias("passage")).write.parquet(folder)
    passages = rows.sparkSession.read.parquet(folder)
    sources = passages.where("source is null").select(
        F.struct(*ROW, F.col("start").alias("k")).alias("source"), "lines", F.col("passage").alias("original"))
    return passages.where("source is not null").join(sources, ["source", "lines"]).where("passage = original").select(*ROW, "start", "lines")


def without_lines(text: Column, gone: Column) -> Column:
    """(text, n_removed): the text without the given lines (numbers among those with text, ascending) and blank lines between."""
    def rest(lines: Column, places: Column) -> Column:
        def cut(k: Column, at: Column) -> Column:
            follows = F.get(gone, at + 1) == k + 1
            return F.struct(F.get(places, k).alias("first"), F.when(follows, F.get(places, k + 1) - 1).otherwise(F.get(places, k)).alias("last"))

        def kept(cuts: Column) -> Column:
            ends = F.array_append(cuts, F.struct(F.size(lines).alias("first"), F.size(lines).alias("last")))
            return F.flatten(F.transform(ends, lambda place, at: once(
                F.coalesce(F.get(cuts, at - 1)["last"], F.lit(-1)) + 1, lambda start: F.slice(lines, start + 1, place["first"] - start))))

        return once(once(F.transform(gone, cut), kept), lambda left: F.struct(
            F.array_join(left, "\n").alias("text"), (F.size(lines) - F.size(left)).alias("n_removed")))

    return once(F.split(text, "\n", -1), lambda lines: once(
        F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: written(F.get(lines, i))), lambda places: rest(lines, places)))


def without_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", count: str | None = "n_removed") -> DataFrame:
    """The documents with repeated passages taken out of ``text`` and the number of their lines in column ``count``.

    An input column of that name is replaced; without a name there is no such column.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "line-hashes")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.xxhash64(F.col(text).cast("string")).alias("content"))
    repetitions(rows).write.parquet(f"{folder}/repetitions")
    found = spark.read.parquet(f"{folder}/repetitions")
    repeated_chunks(found).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    named = chunks.select("doc_id").union(chunks.select("source.doc_id"))
    sure = verified(marked(rows, F.col("doc_id"), named, F.col("doc_id")).where("maybe"), chunks)
    sure.groupBy(*ROW).agg(F.collect_list(F.struct("start", "lines")).alias("chunks")).write.parquet(f"{folder}/removals")
    removals = spark.read.parquet(f"{folder}/removals")

    firsts = found.where(F.col("first") == F.struct(*ROW, "k")).groupBy(*ROW).agg(F.collect_list("k").alias("firsts"))
    numbers = F.flatten(F.transform("chunks", lambda c: F.sequence(c["start"], c["start"] + c["lines"] - 1)))
    kept = F.flatten(F.transform(F.coalesce("firsts", F.array().cast("array<int>")), lambda k: F.array(k, k + 1)))
    gone = removals.join(firsts, ROW, "left").select(*ROW, F.array_sort(F.array_except(numbers, kept)).alias("gone")).where("size(gone) > 0")
    split = marked(rows, F.col("doc_id"), removals, F.col("doc_id"))
    changed = split.where("maybe").join(gone, ROW, "left").withColumn(
        "rest", F.when(F.col("gone").isNotNull(), without_lines(F.col("text"), F.col("gone"))))
    same = split.where("not maybe").select("row", F.lit(None).cast(changed.schema["rest"].dataType).alias("rest"))
    columns = [F.when(F.col("rest").isNull(), F.col("row")[c]).otherwise(F.col("rest.text")).alias(c) if c == text else F.col("row")[c].alias(c)
               for c in docs.columns if c != count]
    total = [F.coalesce("rest.n_removed", F.lit(0)).alias(count)] if count else []
    return changed.select("row", "rest").union(same).select(*columns, *total)
