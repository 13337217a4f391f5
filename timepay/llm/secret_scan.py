"""Secret scan: strings that are credentials, told from harmless ones by a random forest.

Candidates are whole values after an assignment or between quotes, of any length and with any punctuation, and long
unbroken runs of letters, digits and a few signs elsewhere.  The forest sees their length and characters, how often the kind of
character changes, how much of them common words cover, where the document comes from, and the words around.
It is trained on labelled findings.

Null and empty texts have no candidates.  A null source counts as an empty one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timepay.llm.storage import sample_by_hash, stored

#: Java pattern of the candidates: a quoted value after = or :, a bare one after = or a colon and space, a quoted word, a long run.
CANDIDATE = "|".join([
    r"""(?<=[=:] {0,2}")[^"\n]+(?=")""",
    r"""(?<=[=:] {0,2}')[^'\n]+(?=')""",
    r"""(?<=\w {0,2}= {0,2})[^\s"'=]\S*""",
    r"""(?<=\w: {1,2})[^\s"']\S*""",
    r"""(?<=["'])[^\s"']+(?=["'])""",
    r"[A-Za-z0-9+/_\-]{16,}",
])
#: Characters before and after a candidate whose words count as its neighbours.
CONTEXT = 24
#: Labelled findings used for training, at most about so many.
TRAINING_ROWS = 20_000
#: Share of all documents that hold a common word.
DICTIONARY_SHARE = 0.02
MARK = "\x01"
MIN_CHANCE = 0.5

NUMBERS = ["size", "digits", "capitals", "changes", "distinct", "covered"]


def candidates(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, path, start, candidate, before, after); ``start`` counts characters from 0.

    The texts are searched once: marks around the candidates cut them into what lies between and, at every
    second place, the candidates.  The control character that serves as mark counts as a space.
    """
    marked = F.regexp_replace(F.replace("text", F.lit(MARK), F.lit(" ")), CANDIDATE, f"{MARK}$0{MARK}")
    ends = f"named_struct('size', length(p), 'first', left(p, {CONTEXT}), 'last', right(p, {CONTEXT}), 'candidate', if(i % 2 = 1, p, null))"
    cut = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("path"), F.monotonically_increasing_id().alias("row"), F.split(marked, MARK).alias("parts"))
    each = cut.where(F.size("parts") > 1).select("doc_id", "path", "row", F.posexplode(F.expr(f"transform(parts, (p, i) -> {ends})")).alias("i", "part"))
    order = Window.partitionBy("row").orderBy("i")
    each = each.select("doc_id", "path", (F.sum("part.size").over(order) - F.col("part.size")).cast("int").alias("start"), F.col("part.candidate").alias("candidate"),
                       F.lag("part.last").over(order).alias("before"), F.lead("part.first").over(order).alias("after"))
    return each.where("candidate is not null")


def common_words(docs: DataFrame) -> list[str]:
    """The words of three letters or more that at least DICTIONARY_SHARE of all documents with a text have.

    As a document has some hundred different words, these are some ten thousand at most.
    """
    texts = docs.where("text is not null")
    words = texts.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), F.lit(0)))).alias("word"))
    least = DICTIONARY_SHARE * texts.count()
    return [r.word for r in words.groupBy("word").count().where(F.col("count") >= least).select("word").collect()]


def _with_features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    text = F.col("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / F.length(text)

    words = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    near = F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^\p{L}]+")
    return found.withColumns({
        "size": F.length(text).cast("double"), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "changes": share("(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])|(?<=[a-z])(?=[A-Z])"),
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / F.length(text),
        "covered": 1 - F.length(F.regexp_replace(F.lower(text), words, "")) / F.length(text),
        "around": F.concat(F.array(F.concat(F.lit("path:"), "path")), F.filter(near, lambda word: F.length(word) > 2)),
    })


def train(found: DataFrame, labelled: DataFrame, dictionary: list[str]) -> PipelineModel | None:
    """Fit the forest to the candidates that ``labelled`` (doc_id, start, secret) names; None without both kinds."""
    labelled = sample_by_hash(labelled.where("secret is not null").select("doc_id", "start", "secret"), "doc_id", TRAINING_ROWS)
    found = found.join(labelled, ["doc_id", "start"])
    table = stored(_with_features(found, dictionary).select(*NUMBERS, "around", F.col("secret").cast("double").alias("label")), "findings")
    if table.select("label").distinct().count() < 2:
        return None
    steps = [HashingTF(inputCol="around", outputCol="words", numFeatures=128, binary=True), VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"),
             RandomForestClassifier(numTrees=30, maxDepth=6, seed=1, featureSubsetStrategy="onethird")]
    return Pipeline(stages=steps).fit(table)


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The candidates that the forest takes for secrets: doc_id, start, length and chance.

    Without labelled findings of both kinds nothing can be ruled out, and all candidates stay, with a null chance.
    """
    dictionary, found = common_words(docs), stored(candidates(docs), "candidates")
    model = train(found, labelled, dictionary)
    if model is None:
        return found.select("doc_id", "start", F.length("candidate").alias("length"), F.lit(None).cast("double").alias("chance"))
    scored = model.transform(_with_features(found, dictionary)).withColumn("chance", vector_to_array("probability")[1])
    return scored.where(F.col("chance") >= MIN_CHANCE).select("doc_id", "start", F.length("candidate").alias("length"), "chance")
