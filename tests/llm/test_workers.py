"""All operators where executors don't have this package."""

import os
import subprocess
import sys
from pathlib import Path

import cardsmith

JOBS = """
import sys
sys.path.insert(0, sys.argv[1])
from cardsmith.config import local_session
from cardsmith.llm import queries

spark = local_session(cores=2, partitions=2)
try:
    spark.range(1).mapInArrow(lambda batches: (b for b in batches if __import__("cardsmith")), "id long").collect()
except Exception:
    print("workers lack the package")
for job in (
    queries.license_scan, queries.repeated_passages, queries.page_text, queries.toxicity_scores, queries.packed_sequences,
    queries.chat_texts, queries.quality_rules, queries.near_duplicates, queries.web_archives, queries.benchmark_matches,
    queries.token_alignment, queries.found_secrets,
):
    print(job.__name__, job(spark, sys.argv[2]).count() > 0)
from cardsmith.llm.prefix_tree import prefix_tree
print("prefix_tree", prefix_tree(queries.table(spark, sys.argv[2], "conversations"))[0].count() > 0)
"""


def test_operators_travel_with_their_tasks(data_dir, tmp_path):
    root = str(Path(cardsmith.__file__).parents[1])
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not Path(p, "cardsmith").exists())
    run = subprocess.run([sys.executable, "-c", JOBS, root, os.path.join(data_dir, "odd")], cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-3000:]
    lines = run.stdout.splitlines()
    assert lines[0] == "workers lack the package"
    assert len(lines) == 14 and all(line.endswith("True") for line in lines[1:])
