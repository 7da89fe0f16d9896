import tracemalloc

import numpy as np
import pyarrow as pa

from starmart.llm import components, mixing, near_dedup


def test_signing_many_texts_takes_little_memory():
    # Words made up for the test.
    words = np.random.default_rng(1).integers(0, 100_000, (1500, 400)).astype(str)
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(words))), "text": [" ".join(w) for w in words]})
    sign = near_dedup._signed(near_dedup.BANDS, near_dedup.ROWS, near_dedup.SHINGLE_WORDS)
    assert sum(signed.num_rows for signed in sign([batch])) == len(words)
    tracemalloc.start()
    try:
        for _ in sign([batch]):
            pass
        assert tracemalloc.get_traced_memory()[1] < 45 << 20
    finally:
        tracemalloc.stop()


def test_repeated_steps_run_small_queries(spark, monkeypatch):
    # The driver plans every query, and plans that grow with each pass fill its memory.
    scans = []

    def noted(df, name, stored=mixing.stored):
        scans.append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return stored(df, name)

    for module in (components, mixing):
        monkeypatch.setattr(module, "stored", noted)
    links = mixing.stored(spark.range(1, 50).selectExpr("id AS u", "id - 1 AS v"), "links")
    settled = components.hang_lower(components.hang_lower(links))
    assert settled.where("u <= v").count() == 0
    docs = mixing.stored(spark.range(60).selectExpr("id AS doc_id", "repeat('w ', int(id % 7)) AS text", "string(id % 3) AS source"), "docs")
    assert mixing.mix(docs).count() > 60
    assert max(scans) < 15
