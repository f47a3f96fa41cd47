"""Small page files are read many at a time."""

from __future__ import annotations

import os

from snapdiff.plans import pages


def test_tasks_do_not_follow_the_number_of_small_files(spark, tmp_path):
    os.makedirs(tmp_path / "pages")
    for i in range(800):
        (tmp_path / "pages" / f"{i}.html").write_text(f'<h1 class="job-title">Job {i}</h1>')
    records = pages.extract_saved_pages(spark, str(tmp_path / "pages"), str(tmp_path / "records"))
    assert records.where("title = concat('Job ', page_id)").count() == 800
    parts = [f for f in os.listdir(tmp_path / "records") if f.startswith("part-")]
    assert len(parts) <= 2 * spark.sparkContext.defaultParallelism
