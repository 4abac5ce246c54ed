"""Toxicity scores and outlier rules on made-up texts."""

import random

from apptrail.llm.outliers import judge_texts, text_statistics
from apptrail.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, toxic_spans


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_toxic_words_are_learnt_and_found(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randrange(20, 90)).split()
        if toxic := i % 5 == 0:
            for word in rng.sample(["blargh", "Grumph", "snarkle"], 2):  # made-up insults
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, seen = table.drop("toxic"), table.where("doc_id % 4 != 0").select("doc_id", "toxic")
    model = fit_toxicity(docs, seen)
    held_out = score_toxicity(docs, model).join(table, "doc_id").where("doc_id % 4 = 0").collect()
    right = sum((row.score >= 0.5) == bool(row.toxic) for row in held_out)
    assert right / len(held_out) > 0.95
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (2, "", "b"), (3, "é BLARGH snarkle, Grumph", "c")],
                                "doc_id long, text string, score string")
    scores = score_toxicity(odd, model).collect()
    assert len(scores) == 4 and all(0 <= row.score < 0.5 for row in scores if row.doc_id < 3)
    assert {(row.start, row.end) for row in toxic_spans(odd, model).collect()} == {(3, 9), (10, 17), (19, 25)}
    assert sorted(row.doc_id for row in drop_toxic(odd, model).collect()) == [1, 2, 2]
    assert score_toxicity(odd.limit(0), model).count() == 0


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(None, 1), (1, None)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert score_toxicity(docs, model).where("score < 0.5").count() == 2


def test_statistics_of_odd_texts(spark):
    texts = [None, "", " \n ", "a b c d e a b c d e x", "é# $1\n\n x \n x \nX\n x ", "w " * 12]
    docs = spark.createDataFrame([(i, text, None, "s", 1) for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    got = {row.doc_id: tuple(row)[3:8] for row in text_statistics(docs).collect()}
    assert got == {0: (0, 0, 0, 0, 0), 1: (0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0), 3: (11, 11, 0, 0, 10),
                   4: (6, 8, 2, 2, 0), 5: (12, 12, 0, 0, 12)}


def test_outliers_are_rejected_per_group(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, rng.randrange(15, 90)), ("en", None)[i % 2], "s" if i % 3 else None) for i in range(1500)]
    rows += [(2000 + i, " ".join(word + "#$%"[i % 3] * 2 for word in sentence(rng, 40).split()), "en", "s") for i in range(60)]
    rows += [(3000, None, "en", "s"), (3001, "few words", "en", "s"), (3002, sentence(rng, 30), "xx", "rare"), (3003, "a b c " * 9, "en", "s")]
    judged = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows)
    kept = {row.doc_id for row in judged if row.kept}
    assert len(kept & set(range(1500))) > 1470
    assert not kept & {*range(2000, 2060), 3000, 3001, 3003} and 3002 in kept
    assert judge_texts(spark.createDataFrame(rows[:0], "doc_id long, text string, lang string, source string")).count() == 0


def test_small_groups_are_judged_by_wider_ones(spark):
    rng = random.Random(9)

    def junk():
        return " ".join(word + "#$" for word in sentence(rng, 40).split())

    rows = [(i, sentence(rng, rng.randrange(15, 90)), "en", "s") for i in range(1000)]
    rows += [(2000 + i, junk(), "en", "junk") for i in range(99)]
    rows += [(3000 + i, junk() if i % 2 else sentence(rng, 40), "xx", None) for i in range(20)]
    judged = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    kept = {row.doc_id for row in judged if row.kept}
    assert len(judged) == len(rows) and all(row.distance is not None for row in judged)
    assert len(kept & set(range(1000))) > 980 and not kept & set(range(2000, 2099))
    assert kept & set(range(3000, 3020)) == set(range(3000, 3020, 2))


def test_interleaved_lines_are_rejected_where_they_are_rare(spark):
    rng = random.Random(10)

    def lines(repeated):
        return "\n".join(sentence(rng, 12) + "\nread more" * repeated for _ in range(8))

    rows = [(i, lines(i >= 600), "en", "s") for i in range(620)]
    judged = judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    kept = {row.doc_id for row in judged if row.kept}
    assert len(kept & set(range(600))) > 590 and not kept & set(range(600, 620))
    assert not any(row.base_failed for row in judged)
