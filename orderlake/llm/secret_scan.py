"""Credentials in texts, told from look-alikes by a random forest.

Candidates are long words with digits, and what is assigned to or follows a credential name, unless it is a
plain word of a sentence ("Password: required for all"). The forest judges each by its length, the changes
between kinds of characters, the part of it that consists of usual words of the corpus, signs of paths and
addresses, and the words beside it. It learns from labelled findings, so a team can feed its reviews back. Without
reviews, ``obvious_findings`` labels the clear cases: issuer formats and assignments to credential names
on one side, addresses, links, paths and plain numbers on the other.

All work is done by DataFrame expressions and Spark ML. Null and empty texts have no findings. Repeated
rows give their findings once each. If the labelled findings have no secret or nothing else, the forest
gives all candidates that one label.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.line_chunks import once
from orderlake.session import new_work_dir

LEAST_LENGTH = 12
#: Usual words that candidates are held against, and labelled findings that training reads at most.
DICTIONARY_WORDS, TRAINING_FINDINGS = 1000, 20_000
#: Words that name a credential when they stand before it.
NAMES = r"(?i)(passw(or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential|bearer|private[_-]?key)"
#: Well-known shapes: cloud access keys, code host and chat tokens, payment keys, signed web tokens.
ISSUED = r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,}|AIza[0-9A-Za-z_-]{35}|eyJ[0-9A-Za-z_-]+\.eyJ[0-9A-Za-z_-]+\.[0-9A-Za-z_-]+)$"
#: A credential name at the end of a word, with what may stand between it and its value.
NAMED = NAMES + r"s?[\"'\])]*(\s*([=:]+>?|\s(is|was)))?$"
#: A credential name that isn't the beginning of another word, like that of an author.
WHOLE_NAME = NAMES + r"s?(?![A-Za-z])"
#: Readable names: words and years joined by lines.
READABLE = r"^[A-Za-z]+([_-]([A-Za-z]+|(19|20)[0-9]{2}))+$"
#: A credential name in front of its value in one word.
ASSIGNED = r"^(.*?" + NAMES.replace("(?i)", "(?i:") + r"s?)[\"'\])]*[=:]+>?)(?=[^=:>])"
ADDRESS = r"(@|://|^www\.|^[~.]?/|^[A-Za-z]:\\|\.(com|org|net|html?|pdf|png|jpg)\b)"
FEATURES = ["length", "changes", "digits", "capitals", "known", "path", "named_before", "assigned", "plain_after"]


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, place, secret, before, after): candidates, the number of their word in the text and its neighbours.

    A name assigned in the same word (``password=...``) counts as the word before.
    """
    def found(words: Column) -> Column:
        def marked(word: Column, i: Column) -> Column:
            before = F.concat_ws(" ", F.get(words, i - 2), F.get(words, i - 1))
            # a sentence goes on or ends after a plain word; what follows "=" is always a value
            goes_on = before.rlike("(is|was)$") | word.rlike(r"[.!?]$") | F.coalesce(F.get(words, i + 1), F.lit("")).rlike(r"^\p{L}+[.,;:!?]*$")
            prose = word.rlike(r"^\p{L}+[.,;:!?]*$") & ~before.rlike("=>?$") & goes_on
            named = (before.rlike(NAMED) & ~word.rlike(r"^([=:]+>?|is|was|)$") & ~prose) | word.rlike(ASSIGNED)
            return F.when(named | long_with_digit(word), F.struct(
                i.alias("place"), word.alias("word"), before.alias("before"),
                F.coalesce(F.get(words, i + 1), F.lit("")).alias("after"), named.alias("named")))

        return F.filter(F.transform(words, marked), lambda x: x.isNotNull())

    rows = docs.where(F.col(text).rlike("[0-9]") | F.col(text).rlike(NAMES)).select(
        F.col(doc_id).alias("doc_id"), F.inline(once(F.split(F.col(text), r"\s+"), found)))
    assigned = F.when(F.col("word").rlike(ASSIGNED), F.regexp_extract("word", ASSIGNED, 1)).otherwise(
        F.regexp_extract("word", r"^([A-Za-z_-]+[=:]+)[\"']?[^=:/]{8,}$", 1))
    value = F.expr("substring(word, length(name) + 1)")
    bare = F.when(F.col("named"), F.regexp_extract(value, r"^[\"'`(\[{<]*(.*?)[\"'`)\]}>.,;]*$", 1)).otherwise(
        F.regexp_extract(value, r"[A-Za-z0-9_/~][A-Za-z0-9_+/.@:%~=-]*[A-Za-z0-9_=/-]", 0))
    return rows.withColumn("name", assigned).withColumn("secret", bare).where(
        (F.col("named") & (F.col("secret") != "")) | long_with_digit(F.col("secret"))).select(
        "doc_id", "place", "secret", F.trim(F.concat_ws(" ", "before", "name")).alias("before"), "after")


def long_with_digit(word: Column) -> Column:
    """Whether a word is a candidate without a credential name."""
    return (F.length(word) >= LEAST_LENGTH) & word.rlike("[0-9]")


def usual_words(docs: DataFrame, text: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The words of four letters or more that most documents of the corpus hold."""
    found = docs.select(F.explode(F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}]+"))).alias("word"))
    counts = found.where(F.length("word").between(4, 20)).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(words).select("word").collect()]


def with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """What the forest looks at, as numbers beside each candidate."""
    secret, length = F.col("secret"), F.length("secret")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        secret, r"[0-9]+", "0"), r"[A-Z]+", "A"), r"[a-z]+", "a"), r"[^0Aa]+", "-")
    count = lambda pattern: length - F.length(F.regexp_replace(secret, pattern, ""))
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    return found.select(
        "*", length.cast("double").alias("length"), (F.length(kinds) / length).alias("changes"),
        (count("[0-9]") / length).alias("digits"), (count("[A-Z]") / length).alias("capitals"),
        (1 - F.length(F.regexp_replace(F.lower(secret), known, "")) / length).alias("known"),
        secret.rlike(ADDRESS).cast("double").alias("path"), F.col("before").rlike(WHOLE_NAME).cast("double").alias("named_before"),
        F.col("before").rlike(r"[=:]+>?$").cast("double").alias("assigned"),
        F.col("after").rlike(r"^\p{L}+[.,]?$").cast("double").alias("plain_after"))


def obvious_findings(found: DataFrame) -> DataFrame:
    """Candidates whose nature is clear, with ``label`` 1 for secrets and 0 for others."""
    secret = F.col("secret")
    label = F.when(secret.rlike(ISSUED) | (F.col("before").rlike(WHOLE_NAME) & F.col("before").rlike("[=:]+>?$") & ~secret.rlike(ADDRESS)), 1.0).when(
        secret.rlike(ADDRESS) | secret.rlike(READABLE) | secret.rlike(r"^[0-9.,:+()/-]+$") | ~secret.rlike(r"[0-9].*[0-9]"), 0.0)
    return found.withColumn("label", label).where("label is not null")


def train_forest(labelled: DataFrame, findings: int = TRAINING_FINDINGS, trees: int = 20, depth: int = 6) -> PipelineModel:
    """Fit the forest on at most ``findings`` labelled candidates with features, equally weighted by label."""
    sample = labelled.select("secret", "label", *FEATURES).orderBy(F.xxhash64("secret", "before"), "secret").limit(findings)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for label, size in sizes.items():
        weight = F.when(F.col("label") == label, F.lit(sum(sizes.values()) / size)).otherwise(weight)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=9, weightCol="weight")
    rows = assembler.transform(sample.withColumn("weight", weight))
    return PipelineModel([assembler, forest.fit(rows)])


def scan(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All candidates with the forest's ``probability`` of a secret and its verdict ``is_secret``.

    ``labelled`` holds reviewed findings: the columns of ``candidates`` and a ``label``. By default the
    obvious findings of these documents take their place.
    """
    dictionary = usual_words(docs, text)
    # texts are searched once: candidates are few beside them
    folder = new_work_dir(docs.sparkSession, "secrets")
    candidates(docs, doc_id, text).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    examples = with_features(labelled if labelled is not None else obvious_findings(found), dictionary)
    if examples.isEmpty():
        return found.select("*", F.lit(0.0).alias("probability"), F.lit(False).alias("is_secret"))
    judged = train_forest(examples).transform(with_features(found, dictionary))
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return judged.select("doc_id", "place", "secret", "before", "after", chance.alias("probability"),
                         (chance >= 0.5).alias("is_secret"))


def masked(text: Column, found: Column, mask: str) -> Column:
    """The text with its secrets replaced: long ones with digits everywhere, others in their own word alone."""
    def hide(word: Column, secret: Column) -> Column:
        # the value comes last, after a name that may hold the same letters
        after = F.position(F.reverse(secret), F.reverse(word)) - 1
        start = F.length(word) - after - F.length(secret)
        return F.when(after < 0, word).otherwise(F.concat(
            F.substr(word, F.lit(1), start), F.lit(mask), F.substr(word, start + F.length(secret) + 1)))

    gaps = F.regexp_extract_all(text, F.lit(r"(\s+)"), F.lit(1))
    own = once(gaps, lambda between: F.array_join(F.transform(F.split(text, r"\s+"), lambda word, i: F.concat(
        F.aggregate(F.filter(found, lambda f: f["place"] == i), word, lambda w, f: hide(w, f["secret"])),
        F.coalesce(F.get(between, i), F.lit("")))), ""))
    return F.aggregate(F.filter(found, lambda f: long_with_digit(f["secret"])), own,
                       lambda t, f: F.replace(t, f["secret"], F.lit(mask)))


def redacted(docs: DataFrame, labelled: DataFrame | None = None, mask: str = "[secret]",
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Rows without a key are told apart by their texts.
    """
    key = F.coalesce(docs[doc_id].cast("long"), F.xxhash64(docs[text]))
    found = scan(docs.withColumn(doc_id, key), labelled, doc_id, text).where("is_secret").groupBy(F.col("doc_id").alias("_key")).agg(
        F.array_sort(F.collect_set(F.struct("place", "secret")), lambda a, b: F.length(b["secret"]) - F.length(a["secret"])).alias("_secrets"))
    joined = docs.join(found, key == F.col("_key"), "left")
    clean = masked(docs[text], F.col("_secrets"), mask)
    return joined.select(*[F.when(F.col("_key").isNull(), docs[c]).otherwise(clean).alias(c) if c == text else docs[c]
                           for c in docs.columns])
