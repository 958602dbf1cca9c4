"""Run one corpus job on a folder of Parquet tables, and publish its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from vinculo.llm import jobs
from vinculo.runtime.session import get_session
from vinculo.sources.outputs import Output

JOBS = {
    "toxicity": jobs.toxicity_scores,
    "exact_duplicates": jobs.exact_duplicate_groups,
    "near_duplicates": jobs.near_duplicate_groups,
    "line_dedup": jobs.documents_without_repeated_lines,
    "loops": jobs.documents_without_loops,
    "leaks": jobs.benchmark_leaks,
    "pii": jobs.pseudonymized_documents,
    "lm_scores": jobs.language_model_scores,
    "fingerprints": jobs.document_fingerprints,
    "chat": jobs.formatted_conversations,
    "prefixes": jobs.conversation_prefixes,
    "mix": jobs.source_mix,
    "shards": jobs.shard_manifest,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vinculo.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("out_dir", help="folder for outputs; each run adds a version")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    args = parser.parse_args(argv)

    spark = get_session(args.master)
    if args.job == "pii" and not spark.conf.get(jobs.SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {jobs.SECRET_CONFIG_KEY}, or anyone can trace the stand-ins back"
        )
    with Output(spark, f"{args.out_dir}/{args.job}").new_version() as path:
        job_kwargs = {"out_dir": path} if args.job == "shards" else {}
        JOBS[args.job](spark, args.data_dir, **job_kwargs).write.parquet(
            f"{path}/result"
        )
    print(path)


if __name__ == "__main__":
    main()
