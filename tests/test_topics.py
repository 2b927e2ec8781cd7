import json

import pytest
from keelson.streaming import topics as tps


ENV = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def test_no_matching_records_gives_empty_result(spark, odd, tmp_dir):
    from keelson.streaming import runner

    s = runner.file_stream(spark, f"{odd}/topic_records.parquet", tps.TOPIC_RECORDS).where("topic = 'no_such_topic'")
    runner.run(s, runner.folder_sink(f"{tmp_dir}/out"), f"{tmp_dir}/cp")
    out = runner.read_appended(spark, f"{tmp_dir}/out")
    assert out.count() == 0 and out.columns == tps.LANDED_COLUMNS
