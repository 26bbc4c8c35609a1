"""Landing zone I/O: one JSON document per file, with its metadata encoded in the file path.

    <folder>/<shard>/<response id>,<feed>,<ticker>.json

Feed and ticker are percent-encoded to preserve leading zeros, slashes, spaces and accents.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import upper_case
from quotelake.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, Folder, task_file_system

FILES_PER_SHARD = 10_000

# Most file systems limit names to 255 bytes. Longer names are split into path segments, with "=" marking a continuation.
_LONG_NAME, _CONTINUED = "(.{200})(?=.{6})", "/="
_FILE_NAME_PATTERN = r"/(-?\d+),([^,/]*),([^,/]*)\.json$"


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's `content` verbatim to its relative `path`, and return the number of files.

    Spark's text writer would append a newline. Each file is written to a temporary path and renamed
    once complete, so task retries are idempotent.
    """
    target = Folder(files.sparkSession, folder)
    target.make()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = task_file_system(uri)
        for batch in batches:
            for relative_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                parent = posixpath.dirname(f"{root}/{relative_path}")
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{relative_path}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts = files.select("path", "content").mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def write_landing(responses: DataFrame, folder: str) -> int:
    """Write one landing file per response with a 2xx status and a non-empty body."""
    successful = responses.filter("http_status BETWEEN 200 AND 299")
    num_shards = max(math.ceil(successful.count() / FILES_PER_SHARD), 1)
    file_name_expr = "concat(response_id, ',', url_encode(api_called), ',', url_encode(ticker), '.json')"
    files = (
        successful.filter("response_body != ''")
        .dropDuplicates(["response_id"])
        .selectExpr(
            f"""concat(pmod(xxhash64(response_id), {num_shards}), '/',
                       regexp_replace({file_name_expr}, '{_LONG_NAME}', '$1{_CONTINUED}')) AS path""",
            "response_body AS content",
        )
    )
    return write_files(files, folder)


def read_landing(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream one row per landing file, with the raw log columns (except `status`) plus `path`.

    The file modification time is used as `extracted_at`. `id` is null if the file name doesn't
    match the expected pattern.
    """
    files = (
        spark.readStream.schema("response_json string")
        .options(
            wholetext=True, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .format("text")
        .load(folder)
        .selectExpr(
            # Spark reports the path as a URI, where "+" is a literal plus sign rather than a space.
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            "response_json",
            "_metadata.file_modification_time AS extracted_at",
        )
    )
    response_id, feed, ticker = (
        f"regexp_extract(replace(path, '{_CONTINUED}'), r'{_FILE_NAME_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    return files.selectExpr(
        f"try_cast({response_id} AS BIGINT) AS id",
        f"try_url_decode({feed}) AS api_called",
        f"{upper_case(f'try_url_decode({ticker})')} AS ticker",
        "response_json",
        "extracted_at",
        "path",
    )
