"""A benchmark searched in several indexes gives what one index gives."""

import random

from scorewell.llm import decontamination


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    draw = random.Random(11)
    # Made-up items with common and rare words, and documents that hold them with words changed.
    vocabulary = [f"w{int(draw.paretovariate(0.7))}" for _ in range(2000)]
    items = [(k, " ".join(draw.choices(vocabulary, k=draw.randrange(8, 90))), " ".join(draw.choices(vocabulary, k=draw.randrange(3, 9)))) for k in range(60)]
    items += [(60, None, "only an answer"), (61, None, None), (3, items[3][1], items[3][2])]
    docs = []
    for k in range(300):
        _, question, answer = draw.choice(items[:60])
        changed = f"{question} {answer}".split()
        for _ in range(draw.randrange(4)):
            changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
        docs.append((k, " ".join([*draw.choices(vocabulary, k=30), *changed, *draw.choices(vocabulary, k=30)])))
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    corpus = spark.createDataFrame(docs, "doc_id long, text string")

    def found():
        return sorted(map(tuple, decontamination.benchmark_matches(corpus, table).collect()))

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 9)
    assert found() == whole and len(whole) > 100
