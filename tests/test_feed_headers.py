"""Headers of many CSV files at once."""

from __future__ import annotations

import os
import tempfile
import uuid

from shelfline.sources import files


def test_headers_of_many_files_take_few_jobs(spark):
    folder = tempfile.mkdtemp(prefix="headers-")
    # Made-up files: two headers, a blank first line, a name with special characters and an empty file.
    texts = {f"{i}.csv": "a,b\n1,2\n" if i % 2 else '\n"b","a c"\n1,2\n' for i in range(20)} | {"x {1} %20.csv": "a,b\n", "none.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "headers")
    try:
        found = files.feed_headers(spark, folder)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {tuple(header): len(names) for header, names in found} == {("a", "b"): 11, ("b", "a c"): 10, (): 1}
    assert jobs < 10
