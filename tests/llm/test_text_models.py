"""Language and toxicity models: held-out accuracy and odd rows."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saaslens.llm import language, toxicity
from saaslens.llm.queries import fold

ODD = [(-1, None, "en"), (-2, "", "en"), (-3, "12 34 !!", "en"), (-4, "x" * 200_000, None), (-5, "ab", None)]


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_language_model(documents.where(fold(5) != 0))
    judged = language.identify_languages(documents.where(fold(5) == 0).withColumn("score", F.lit("clash")), model)
    right, rejected = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int"))).first()
    assert right > 0.97 and rejected == 0
    odd = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(ODD, "doc_id long, text string, lang string"), model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected and odd[i].score == 0 for i in (-1, -2, -3))
    assert odd[-4].lang_pred != "und"
    greek = spark.createDataFrame([(1, "αυτό είναι ένα κείμενο σε άλλη γλώσσα", None)], "doc_id long, text string, lang string")
    assert language.identify_languages(greek, model).first().rejected


#: The same sentence of a public declaration in languages that the documents don't have, and what isn't language at all.
UNKNOWN = [
    "Bütün insanlar özgür, onur ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı kardeşlik zihniyeti ile hareket etmelidirler.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.",
    "Minden emberi lény szabadon születik és egyenlő méltósága és joga van. Az emberek, ésszel és lelkiismerettel bírván, egymással szemben testvéri szellemben kell hogy viseltessenek.",
    " ".join(f"{random.Random(i).getrandbits(128):032x}" for i in range(30)),
]


def test_unknown_languages_are_rejected_and_short_texts_stay(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit_language_model(documents)
    unknown = spark.createDataFrame(list(enumerate(UNKNOWN)), "doc_id long, text string")
    assert [r.rejected for r in language.identify_languages(unknown, model).collect()] == [True] * len(UNKNOWN)
    short = documents.select("doc_id", F.array_join(F.slice(F.split("text", " "), 1, 6), " ").alias("text")).where(r"text rlike '^[\\p{L} .,]{12,}$'")
    kept, number = language.identify_languages(short, model).agg(F.avg((~F.col("rejected")).cast("int")), F.count("*")).first()
    assert number > 300 and kept > 0.99


def test_distances_equal_plain_cosines(spark):
    """Small made-up texts; every cosine is computed from plain dictionaries."""
    rows = [(i, " ".join(random.Random(i).choices(words, k=12)), lang) for lang, words in (("x", ["abba", "caro", "dino"]), ("y", ["wuzz", "kyxy", "qopp"])) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(table)
    for row in language.identify_languages(table, model).collect():
        counts = language.ngram_counts(pa.array([row.text]))[0]
        own = {i: math.log1p(n) * model.weights[i] for i, n in enumerate(counts) if n}
        size = math.sqrt(sum(v * v for v in own.values()))
        cosines = [(sum(v * c[i] for i, v in own.items()) / size, label) for c, label in zip(model.centroids, model.labels)]
        assert row.lang_pred == max(cosines)[1] == row.lang and abs(row.score - max(cosines)[0]) < 1e-4


def test_nothing_to_learn_from(spark):
    nothing = spark.createDataFrame([(1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")
    for table in (nothing, nothing.limit(0)):
        model = language.fit_language_model(table)
        judged = language.identify_languages(nothing, model).orderBy("doc_id").collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in judged] == [("und", 0, True), ("und", 0, False)]
        assert language.identify_languages(nothing.limit(0), model).collect() == []


def test_disguised_words_are_restored_and_scored(spark):
    """Made-up sentences; the marked words are mild insults chosen for the test."""
    rng = random.Random(4)
    calm = "the garden train water table river letter winter station market mountain paper kitchen music island story number".split()
    rows = []
    for i in range(400):
        words, bad = rng.choices(calm, k=30), i % 5 == 0
        words[7] = rng.choice(["idiot", "moron"]) if bad else words[7]
        rows.append((i, " ".join(words), int(bad)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(documents, documents)
    tests = ["such an 1d10t here", "m.o.r.o.n of a river", "iiidiooot", "you i d i o t there", "the m0r0n!", "the garden, the r1ver!!", "", None, "a a a a", "!!! $$$ 123"]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string"), model)
    flagged = [r.score >= 0.3 for r in scored.orderBy("doc_id").collect()]
    assert flagged == [True] * 5 + [False] * 5
    for table, score in ((documents.where("toxic = 0"), 0), (documents.where("toxic = 1"), 1), (documents.limit(0), 0)):
        plain = toxicity.fit_toxicity_model(table, table)
        assert all(abs(r.score - score) < 0.02 and r.evidence == [] for r in toxicity.score_toxicity(documents, plain).collect())
    assert toxicity.score_toxicity(documents.limit(0), model).collect() == []


def every_path(spaced: str, letters) -> tuple[float, str]:
    """The cheapest reading of ``spaced`` among all of them."""
    best = []

    def go(at, before, a, b, cost, text):
        if at == len(spaced):
            best.append((cost + (letters.triples[a, b, 0] if b else 0), text.strip()))
        elif spaced[at] == " ":
            go(at + 1, before, a, b, cost, text)
            if b:
                go(at + 1, before, 0, 0, cost + letters.triples[a, b, 0], text + " ")
        else:
            for symbol, price, letter in toxicity.readings(spaced[at], before):
                step = (letters.triples[a, b, symbol] if b else letters.pairs[0, symbol]) if symbol else 0
                go(at + 1, spaced[at], *((b, symbol) if symbol else (a, b)), cost + price + step, text + letter)

    go(0, "", 0, 0, 0.0, "")
    return min(best)


def test_spaces_are_decoded_in_the_lattice(spark):
    """Made-up sentences with mild insults chosen for the test."""
    said = ["what a moron he is", "such an idiot and a moron", "a river and a table", "the idiot is at a table", "he is a moron or an idiot"] * 9
    letters = toxicity.letter_costs(spark.createDataFrame([(t,) for t in said], "text string"))
    examples = {
        "x a m o r o n": "a moron", "i d i o t.": "idiot", "m o r o n i d i o t": "moron idiot", "1 d 1 0 t !": "idiot", "an i d i o t é": "an idiot",
    }
    for text, want in examples.items():
        names, codes, _ = toxicity.restored_words(pa.array([text]), letters)
        assert want in " ".join(names[c] for c in codes), text
    rng = random.Random(6)
    for _ in range(150):
        spaced = " ".join(rng.choices("amoridt1!0é", k=rng.randint(2, 7)))
        assert toxicity.respace(spaced, letters) == every_path(spaced, letters)[1]
