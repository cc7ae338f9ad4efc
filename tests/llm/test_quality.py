import os

import numpy as np
import pandas as pd
import pyarrow as pa

from meterline.llm import quality


def test_held_out_labels_are_predicted(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = quality.quality_scores(spark, folder).toPandas()
    assert len(found) == len(pd.read_parquet(f"{folder}/documents.parquet", columns=["doc_id"]))
    assert found.score.between(0, 1).all() and (found.predicted == (found.score >= 0.5)).all()
    known = found[found.held_out].merge(pd.read_parquet(f"{folder}/labels.parquet"), on="doc_id").dropna()
    good = known.quality == 1
    places = known.score.rank()
    auc = (places[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.98 and (known.predicted == known.quality).mean() > 0.97


def test_odd_rows_and_labels(spark, scratch):
    texts = ["plain words here.", None, "", "A" * 400_000, "\0   ", "plain words here."]
    rows = spark.createDataFrame([(n, text, 0.5) for n, text in enumerate(texts)], "doc_id long, text string, quality double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_texts(rows, quality.train(rows, none)).orderBy("doc_id").collect()
    assert [row.quality for row in scored] == [0.5] * 6
    labels = spark.createDataFrame([(0, 1), (3, 0), (4, None), (None, 1), (77, 1)], "doc_id long, quality int")
    scored = quality.score_texts(rows, quality.train(rows, labels)).orderBy("doc_id").collect()
    assert scored[0].quality == scored[5].quality and scored[1].quality == scored[2].quality
    assert quality.score_texts(rows.limit(0), quality.train(rows.limit(0), labels)).count() == 0


def test_statistics_of_a_text_do_not_depend_on_the_others():
    texts = ["Ab c1!\n", "", "é é é", "x" * 300_000, "the the cat. the"]
    together = quality.text_statistics(pa.array(texts))
    alone = np.concatenate([quality.text_statistics(pa.array([text])) for text in texts])
    assert (together == alone).all() and not together[1].any()


def test_arrays_walk_like_nodes():
    numbers = np.random.default_rng(3)
    rows = numbers.normal(size=(400, 3))
    model = quality.boost(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float))

    def walk(row):
        total = model.prior
        for statistic, limit, leaf in zip(model.statistic, model.limit, model.leaf):
            node = 0
            while node < len(statistic):
                node = 2 * node + (2 if row[statistic[node]] > limit[node] else 1)
            total += leaf[node - len(statistic)]
        return 1 / (1 + np.exp(-total))

    found = model.probability(rows)
    assert np.allclose(found, [walk(row) for row in rows])
    assert ((found > 0.5) == (rows[:, 0] * rows[:, 1] > 0)).mean() > 0.9
