"""Generate text reports for images with a user-supplied image-to-text model."""

from __future__ import annotations

from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame

from carespark.formats import BadFileError, png
from carespark.operators.imaging import pictures, render
from carespark.operators.imaging.reading import Decoder
from carespark.operators.models import (
    NO_RETRIES,
    ModelCaller,
    ModelLoader,
    ConcurrentModelCaller,
    RetryPolicy,
    call_model,
)
from carespark.operators.rowwise import flat_map_rows
from carespark.operators.sizing import num_stream_partitions
from carespark.session import get_parallelism

# Defaults for requests that don't specify these values.
DEFAULT_SYSTEM_PROMPT = "You are an expert radiologist."
DEFAULT_PROMPT = "Describe this X-ray"
MAX_NEW_TOKENS = 450
# Each concurrent call within a task needs its own copy of the model.
MAX_CALLS_PER_TASK = 8


def _generate_report(
    model, system_prompt: str, prompt: str, image_content: dict, max_new_tokens: int
) -> str:
    messages = [
        {"role": "system", "content": [{"type": "text", "text": system_prompt}]},
        {
            "role": "user",
            "content": [
                {"type": "text", "text": prompt},
                {"type": "image", **image_content},
            ],
        },
    ]
    return model(messages, max_new_tokens=max_new_tokens)[-1]["content"]


def write_reports(
    requests: DataFrame,
    load_model: ModelLoader,
    max_new_tokens: int = MAX_NEW_TOKENS,
    concurrency: int | None = None,
    retries: RetryPolicy = NO_RETRIES,
) -> DataFrame:
    """Generate one report per ``image_id`` from requests with a PNG ``image``, a ``system_text`` and a ``prompt``.

    The model is called as ``model(messages, max_new_tokens=...)`` with a system and a user message in
    the standard chat format. It must return the conversation, with the report as the last message. An image
    that is not a complete PNG gets an ``error`` and is never sent to the model.
    """

    def invoke_model(model, png_error, image, system_prompt, prompt):
        if png_error:
            raise BadFileError(png_error)
        return _generate_report(
            model, system_prompt, prompt, {"image": image}, max_new_tokens
        )

    deduped_df = requests.dropDuplicates(["image_id"]).fillna(
        {"system_text": DEFAULT_SYSTEM_PROMPT, "prompt": DEFAULT_PROMPT}
    )
    validated_df = deduped_df.withColumn(
        "flaw", pictures.png_structure("image")["error"]
    )
    input_cols = ["flaw", "image", "system_text", "prompt"]
    results_df = call_model(
        validated_df,
        load_model,
        invoke_model,
        input_cols,
        ["image_id"],
        retries,
        concurrency,
    )
    return results_df.selectExpr(
        "image_id", "error IS NULL AS ok", "reply AS report", "error"
    )


def generate_reports(
    files: DataFrame,
    load_model: ModelLoader,
    retries: RetryPolicy = NO_RETRIES,
    concurrency: int | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Add a ``report`` or the last ``error``, plus ``attempts``, to DICOM files with a ``local_path`` and ``hash``.

    The model receives the default prompts, the first frame as a full-size PNG, and the file's hash as ``sha1``.
    Images are rendered in the task that calls the model, so only paths are shuffled. Files that can't be
    decoded are never sent to the model.

    At most ``concurrency`` calls run at once, by default one per task slot. With a time limit, any concurrency
    beyond one call per core is used while calls are stalled, so that a hung call doesn't leave a core idle.
    """

    def invoke_model(model, image, sha1):
        return _generate_report(
            model,
            DEFAULT_SYSTEM_PROMPT,
            DEFAULT_PROMPT,
            {"image": image, "sha1": sha1},
            MAX_NEW_TOKENS,
        )

    def process_file(caller, source, sha1):
        frame, error = render.read_first_frame(source, decoder)
        if frame is None:
            yield None, error or "undecodable", 0
        else:
            yield caller.call(png.encode(render.to_8_bits(frame)), sha1)

    max_calls = (
        get_parallelism(files.sparkSession) if concurrency is None else concurrency
    )
    num_tasks = num_stream_partitions(files.sparkSession)
    if retries.time_limit is None or max_calls < 2 * num_tasks:
        num_tasks = max_calls
        create_caller = partial(ModelCaller, load_model, invoke_model, retries)
    else:
        create_caller = partial(
            ConcurrentModelCaller,
            load_model,
            invoke_model,
            retries,
            min(max_calls // num_tasks, MAX_CALLS_PER_TASK),
        )
    repartitioned_df = files.repartition(num_tasks)
    schema = "report string, error string, attempts int"
    return flat_map_rows(
        repartitioned_df,
        process_file,
        ["local_path", "hash"],
        schema,
        files.columns,
        create_caller,
        methodcaller("close"),
    )
