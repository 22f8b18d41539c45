"""Document quality in a session that other jobs have used."""

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from landledger.llm import site_quality


def test_quality_after_an_observed_write(spark, tmp_path):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(str(tmp_path / "observed"))
    assert seen.get["rows"] == 3
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choices(["fine", "words", "here"] if i % 2 else ["awful", "rude", "here"], k=20)), "site", "en")
            for i in range(80)]
    table = spark.createDataFrame([*docs, (None, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, good int")
    judged = {r["doc_id"]: r["kept"] for r in site_quality.judge_quality(table, labels).collect()}
    assert len(judged) == 81 and all(judged[i] == bool(i % 2) for i in range(80))
