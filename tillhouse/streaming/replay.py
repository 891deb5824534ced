"""Replay historical data through a streaming job to backfill its tables or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import parse_file_business_date
from tillhouse.operators.reshape import distinct_dates
from tillhouse.scratch import ScratchDir, write_staging_files
from tillhouse.session import run_concurrently
from tillhouse.sources.archive import restore_files
from tillhouse.sources.files import BATCH_BYTES, stream_lines

NUM_WAVES = 3


def process_available_input(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start or resume a query from ``checkpoint`` and block until it has processed all available input and stopped."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def split_into_waves(
    df: DataFrame, range_key: Column, sorted_values: Sequence, waves: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ranges of ``range_key``, dividing the ascending ``sorted_values`` evenly."""
    wave_dfs = []
    for wave in range(1, waves):
        before_cutoff = (
            range_key < sorted_values[len(sorted_values) * wave // waves]
            if sorted_values
            else F.lit(False)
        )
        wave_dfs.append(df.filter(before_cutoff))
        df = df.filter(~before_cutoff)
    return [*wave_dfs, df]


def replay_tables(
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    waves: int = NUM_WAVES,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay ``tables`` through ``job`` as separate streams in arrival order, restarting the job for each wave.

    A wave may span multiple micro-batches, each reading up to ``batch_bytes`` of files per table.
    """
    spark = tables[0].sparkSession
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}

    def build_writer(*input_dirs: str) -> DataStreamWriter:
        readers = (
            spark.readStream.schema(df.schema).options(**options) for df in tables
        )
        return job(
            *(
                reader.parquet(input_dir)
                for reader, input_dir in zip(readers, input_dirs, strict=True)
            )
        )

    sources = [
        split_into_waves(df, F.col("arrived"), distinct_dates(df, "arrived"), waves)
        for df in tables
    ]
    _replay(build_writer, sources, write_staging_files)


def replay_files(
    job: Callable[[DataFrame], DataStreamWriter],
    archive: DataFrame,
    waves: int = NUM_WAVES,
) -> None:
    """Restore the dated files in ``archive`` to the input directory of ``job``, restarting the job for each wave.

    Each wave is one micro-batch, so a restored file's parts stay together. Increase ``waves`` for smaller batches.
    """
    dates = distinct_dates(
        archive.select("uri").distinct(), parse_file_business_date("uri")
    )
    wave_dfs = split_into_waves(
        archive, F.right("uri", F.lit(8)), [f"{day:%Y%m%d}" for day in dates], waves
    )
    _replay(
        lambda input_dir: job(
            stream_lines(archive.sparkSession, input_dir, batch_bytes=None)
        ),
        [wave_dfs],
        restore_files,
    )


def _replay(
    build_writer: Callable[..., DataStreamWriter],
    sources: list[list[DataFrame]],
    write_files: Callable[[DataFrame, str], object],
) -> None:
    """Stage the waves of all sources concurrently, then publish and process them one wave at a time."""
    spark = sources[0][0].sparkSession
    with ScratchDir(spark) as scratch:
        checkpoint = scratch.new_path("checkpoint")
        input_dirs = [scratch.new_folder("inbox") for _ in sources]
        waves = [
            [(df, scratch.new_path("wave")) for df in wave]
            for wave in zip(*sources, strict=True)
        ]
        run_concurrently(
            spark,
            *(
                partial(write_files, df, staging_dir)
                for wave in waves
                for df, staging_dir in wave
            ),
        )
        writer = build_writer(*input_dirs)
        for wave in waves:
            for (_, staging_dir), input_dir in zip(wave, input_dirs, strict=True):
                scratch.publish(staging_dir, input_dir)
            process_available_input(writer, checkpoint)
