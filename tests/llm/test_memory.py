import re
from pathlib import Path

from pyspark.sql.functions import array

from docklake.llm import lines
from docklake.llm.memory import release_freed_memory


def resident_megabytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_releases_freed_memory_from_fragmented_heap():
    blocks = [bytearray(b"x") * 50_000 for _ in range(2_000)]
    del blocks[::2]
    rss_before_mb = resident_megabytes()
    release_freed_memory()
    assert resident_megabytes() < rss_before_mb - 25


def test_plan_with_rank_table_stays_under_half_a_megabyte(spark):
    sketch = lines._WordFrequencySketch(
        [index * 7_919 % 1_000 for index in range(2**16)], counter_bits=16, tasks=8
    )
    tokens_df = spark.range(1).select(sketch.tokens(array("id")).alias("tokens"))
    assert len(tokens_df._jdf.queryExecution().executedPlan().toString()) < 2**19
