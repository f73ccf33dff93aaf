"""Secrets left in texts: candidates by shape, false positives removed by a random forest.

A candidate is a run of at least twelve letters, digits and signs, one of them a
digit, or whatever is assigned to a name such as password, however short.  A word
can hold many, as addresses and JSON without spaces do.  The forest judges it by its length, how often the kind of
character changes, how much of it dictionary words cover, where the document
comes from, and the words around it.  It is trained on labelled findings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_CHARS = 12
RUN = "A-Za-z0-9+/_-"
LONG_RUN = rf"(?<![{RUN}])(?=[{RUN}]{{{LEAST_CHARS}}})(?=[A-Za-z+/_-]*+[0-9])"
# A name whose value is a secret, with a number and the quote that may close it.
NAMED = r"(?i:password|passwd|passphrase|\bpass|pwd|secret|token|credentials?|auth|(?:api|access|private|secret|client)[_-]?key)(?:[_-]?[A-Za-z]?[0-9]{1,3})?\\?[\"']?"
GIVEN = "\x01"  # stands before a word for a name in the words before it, and once more for its sign
# The next candidate of a word with all that precedes it: an assigned value (group 1) or a long run (group 2).
PIECE = (
    rf"(?s)\G.*?(?:(?=[:={GIVEN}])(?<=^{GIVEN}|{NAMED})[:={GIVEN}]+\\?[\"']?([^\s\"'`&,;<>]*[^\s\"'`&,;<>.\\])"
    rf"|{LONG_RUN}([{RUN}]++(?:={{1,2}}(?![=\"'{RUN}]))?))"
)
# Words that placeholders and names are made of, and words that stand by secrets and by harmless numbers.
DICTIONARY = (
    "access|account|admin|api|change|client|code|default|demo|dummy|example|file|image|invalid|key|local|my|name|none|page|"
    "pass|password|placeholder|private|public|sample|secret|server|some|test|text|this|token|user|value|version|your"
)
SECRET_WORDS = r"(?i)pass(word|wd|phrase)?\b|pwd|token|secret|key\b|credential|auth"
HARMLESS_WORDS = r"(?i)\b(commit|sha\d*|md5|hash|checksum|digest|uuid|order|card|invoice|isbn|version|revision)\b"
PATH_GROUPS = 16
TREES, TREE_DEPTH, SEED = 30, 6, 7
TRAINING_ROWS = 50_000  # labelled findings learned from; more are sampled by hash
SECRET_FROM = 0.5


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Every candidate of every text: id, path, place (its word, from 0), value, and the words before and after.

    For a candidate inside a word, these are the parts of the word next to it.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    split = docs.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"), words.alias("words"))

    def word(place: Column, step: int = 0) -> Column:
        return F.coalesce(F.get("words", place + step), F.lit(""))

    def assigns(text: Column) -> Column:
        return text.endswith(":") | text.endswith("=")

    def given(place: Column) -> Column:
        """What stands for a name in the words before: nothing, the name, or the name and its sign."""
        last, here = word(place, -1), word(place)
        named = F.right(F.concat(word(place, -2), last), F.lit(40)).rlike(rf"{NAMED}[:=]+$")
        opened = (here.startswith("=") | here.startswith(":")) & F.right(last, F.lit(40)).rlike(f"{NAMED}$")
        return F.when(assigns(last) & named, GIVEN * 2).when(opened, GIVEN).otherwise("")

    def shaped(place: Column) -> Column:
        here = word(place)
        inside = (here.contains("=") | here.contains(":")) & here.rlike(f"{NAMED}[:=]")
        return ((F.length(here) >= LEAST_CHARS) & here.rlike(LONG_RUN)) | inside | (given(place) != "")

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), shaped)
    found = split.select("id", "path", "words", F.explode(places).alias("place"))
    place = F.col("place")
    found = found.select(
        "id", "path", "place", F.concat_ws(" ", word(place, -2), word(place, -1)).alias("earlier"), word(place, 1).alias("later"),
        F.concat(given(place), word(place)).alias("word"),
    )
    pieces = [F.regexp_extract_all("word", F.lit(PIECE), F.lit(group)).alias(name) for group, name in enumerate(("whole", "assigned", "run"))]
    found = found.select("id", "path", "place", "earlier", "later", *pieces).withColumn("pieces", F.size("whole"))
    found = found.select("id", "path", "place", "earlier", "later", "pieces", F.posexplode(F.arrays_zip("whole", "assigned", "run")).alias("piece", "part"))
    value = F.concat("part.assigned", "part.run")
    inside = F.translate(F.left("part.whole", F.length("part.whole") - F.length(value)), GIVEN, "")
    return found.select(
        F.col("id").alias(id_col), "path", "place", value.alias("value"),
        F.when(F.col("piece") == 0, F.concat_ws(" ", "earlier", inside)).otherwise(inside).alias("before"),
        F.when(F.col("piece") == F.col("pieces") - 1, F.col("later")).otherwise("").alias("after"),
    )


def features() -> dict[str, Column]:
    """What the forest knows of a candidate (columns path, value, before, after)."""
    value, length = F.col("value"), F.greatest(F.length("value"), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    around = F.concat_ws(" ", "before", "after")
    return {
        "length": F.length("value").cast("double"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "beyond_hex": share("[^0-9a-fA-F]"),
        "kind_changes": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "dictionary": 1 - F.length(F.regexp_replace(value, rf"(?i){DICTIONARY}", "")) / length,
        "path_group": F.pmod(F.xxhash64(F.coalesce("path", F.lit(""))), F.lit(PATH_GROUPS)).cast("double"),
        "by_secret_word": around.rlike(SECRET_WORDS).cast("double"),
        "by_harmless_word": around.rlike(HARMLESS_WORDS).cast("double"),
    }


def train(labelled: DataFrame) -> PipelineModel | None:
    """Fit the forest on findings with path, value, before, after and is_secret; None without both labels."""
    rows = labelled.where("value is not null and is_secret is not null").select(
        F.col("is_secret").cast("double").alias("label"), *(v.alias(k) for k, v in features().items()), F.xxhash64("value", "before").alias("draw")
    )
    rows = rows.orderBy("draw").limit(TRAINING_ROWS)
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features()), outputCol="features"), forest]).fit(rows)


def judge(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``found`` with score, the forest's probability that a candidate is a secret; 1 for all without a forest."""
    if model is None:
        return found.withColumn("score", F.lit(1.0))
    judged = model.transform(found.select("*", *(v.alias(k) for k, v in features().items())))
    return judged.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def find_secrets(docs: DataFrame, labelled: DataFrame, **columns: str) -> DataFrame:
    """Candidates that the forest takes for secrets, over whole texts, with their score.

    Null and empty texts have none; a missing path is a path of its own;
    repeated rows are each searched.  Other columns of ``docs`` are ignored.
    """
    return judge(candidates(docs, **columns), train(labelled)).where(F.col("score") >= SECRET_FROM)
