"""Replay a stored log through a streaming job, to backfill its tables or test it on historical traffic."""

from pyspark.sql import DataFrame

from hitloom.functions.sql import number
from hitloom.streaming.job import StreamJob, read_line_stream


def replay(
    lines: DataFrame, job: StreamJob, batches: int = 3, partitions: int | None = None
) -> DataFrame:
    """Replay `lines` through a new job in `seq` order, in batches of roughly equal size, and return its result.

    Each batch is written to the job's input directory while the job is stopped, so it is processed as
    one micro-batch regardless of its file count. The job then resumes from its checkpoint. For
    `partitions`, see `read_line_stream`.
    """
    input_dir = f"{job.folder}/inbox"
    for batch_index, seq_filter in enumerate(_build_seq_range_filters(lines, batches)):
        lines.where(seq_filter).write.mode(
            "append" if batch_index else "errorifexists"
        ).parquet(input_dir)
        job.start(
            read_line_stream(job.spark, input_dir, partitions=partitions),
            availableNow=True,
        ).awaitTermination()
    return job.result()


def _build_seq_range_filters(lines: DataFrame, num_ranges: int) -> list[str]:
    """Build predicates on `seq` that split the log into at most `num_ranges` contiguous ranges."""
    probabilities = ", ".join(number(i / num_ranges) for i in range(num_ranges))
    [[quantiles]] = lines.selectExpr(
        f"percentile_approx(seq, array({probabilities}), 1000)"
    ).collect()
    boundaries = sorted(set((quantiles or [])[1:]))
    lower_bounds = ["true", *(f"seq > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"seq <= {boundary}" for boundary in boundaries), "true"]
    return [f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)]
