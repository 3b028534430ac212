"""Call a user-supplied model once per row.

A model is passed as a loader: a function that returns the callable model. The loader runs once per task
on the executors, so weights and connections are never pickled or initialized per row. The model is called
every time the result is evaluated, so save or checkpoint the result before reusing it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame

from carespark.operators.isolation import SubprocessFunction, format_error
from carespark.operators.rowwise import flat_map_rows
from carespark.operators.sizing import spread
from carespark.sources import folders, storage
from carespark.validation import require_positive

ModelLoader = Callable[[], Callable]
# A call is considered stalled once it has used this fraction of its time limit.
_STALL_TIMEOUT_FRACTION = 0.1


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, non-retryable error substrings, and the initial exponential backoff delay.

    An attempt that exceeds ``time_limit`` seconds fails with ``timed out``. When a limit is set, the model
    runs in a subprocess of its task. On timeout, the subprocess is killed and the model is reloaded.
    """

    attempts: int = 1
    fatal: tuple[str, ...] = ()
    pause_seconds: float = 0.0
    time_limit: float | None = None

    def __post_init__(self):
        require_positive(attempts=self.attempts)
        if self.time_limit is not None:
            require_positive(time_limit=self.time_limit)


NO_RETRIES = RetryPolicy()


def _get_encoded_reply(ask: Callable[..., str], model: Callable, *arguments) -> bytes:
    reply = ask(model, *arguments)
    if not isinstance(reply, str):
        raise TypeError(
            f"the model answered with {type(reply).__name__} instead of text"
        )
    return reply.encode(errors="replace")


class ModelCaller:
    """Loads a model within a task and invokes it as ``ask(model, *arguments)``, one call at a time."""

    def __init__(
        self,
        load_model: ModelLoader,
        ask: Callable[..., str],
        retries: RetryPolicy = NO_RETRIES,
    ):
        def load_func() -> Callable[..., bytes]:
            return partial(_get_encoded_reply, ask, load_model())

        self._retries = retries
        self._process = (
            None
            if retries.time_limit is None
            else SubprocessFunction(load_func, retries.time_limit)
        )
        self._ask = self._process or load_func()

    def call(self, *arguments) -> tuple[bytes | None, bytes | None, int]:
        """Call the model with retries and return ``(reply, last_error, attempts)``, with text encoded as UTF-8."""
        for attempt in count(1):
            self.start()
            if result := self.try_once(attempt, *arguments):
                return result

    def start(self) -> None:
        # A model load failure is not a row-level error, so let it fail the task.
        if self._process:
            self._process.start()

    def try_once(
        self, attempt: int, *arguments
    ) -> tuple[bytes | None, bytes | None, int] | None:
        """Make one attempt. Return the same tuple as :meth:`call`, or back off and return None if a retry is needed."""
        try:
            return self._ask(*arguments), None, attempt
        except Exception as error:
            message = format_error(error)
            if attempt == self._retries.attempts or any(
                substring in message for substring in self._retries.fatal
            ):
                return None, message.encode(errors="replace"), attempt
        time.sleep(self._retries.pause_seconds * 2 ** (attempt - 1))
        return None

    def close(self) -> None:
        if self._process:
            self._process.stop()


class ConcurrentModelCaller:
    """Like :class:`ModelCaller` with a time limit, but a stalled call doesn't block subsequent rows.

    At most ``max_calls`` are in flight. Each makes all its attempts in its own subprocess, so another copy of the
    model is loaded only when a call stalls. Pool threads wait for results; only the task's own thread forks.
    """

    def __init__(
        self,
        load_model: ModelLoader,
        ask: Callable[..., str],
        retries: RetryPolicy,
        max_calls: int,
    ):
        self._callers = [
            ModelCaller(load_model, ask, retries) for _ in range(max_calls)
        ]
        self._free = list(self._callers)
        self._running: dict[Future, tuple] = {}
        self._threads = ThreadPoolExecutor(max_calls)
        self._patience = retries.time_limit * _STALL_TIMEOUT_FRACTION

    def call(self, *arguments) -> Iterable:
        """Return the values of :meth:`ModelCaller.call`, as a lazy iterator that blocks on read if the call stalls."""
        while not self._free:
            self._advance()
        result = []
        self._begin(self._free.pop(), 1, arguments, result)
        stall_deadline = time.monotonic() + self._patience
        while (
            not result and (remaining_seconds := stall_deadline - time.monotonic()) > 0
        ):
            self._advance(remaining_seconds)
        return tuple(result) or self._awaited(result)

    def close(self) -> None:
        for caller in self._callers:
            caller.close()
        self._threads.shutdown(cancel_futures=True)

    def _begin(
        self, caller: ModelCaller, attempt: int, arguments: tuple, result: list
    ) -> None:
        caller.start()
        self._running[self._threads.submit(caller.try_once, attempt, *arguments)] = (
            caller,
            attempt,
            arguments,
            result,
        )

    def _advance(self, timeout: float | None = None) -> None:
        """Wait for an attempt to complete, then record its result or submit a retry."""
        for future in wait(self._running, timeout, FIRST_COMPLETED).done:
            caller, attempt, arguments, result = self._running.pop(future)
            if values := future.result():
                result.extend(values)
                self._free.append(caller)
            else:
                self._begin(caller, attempt + 1, arguments, result)

    def _awaited(self, result: list) -> Iterator:
        while not result:
            self._advance()
        yield from result


def _repartition_for_concurrency(df: DataFrame, concurrency: int | None) -> DataFrame:
    if concurrency is None:
        return spread(df)
    require_positive(concurrency=concurrency)
    return df.repartition(concurrency)


def call_model(
    df: DataFrame,
    load_model: ModelLoader,
    ask: Callable[..., str],
    inputs: Sequence[Column | str],
    keep: Sequence[str],
    retries: RetryPolicy = NO_RETRIES,
    concurrency: int | None = None,
) -> DataFrame:
    """Call ``ask(model, *inputs)`` per row and return the ``keep`` columns plus ``reply``, ``error`` and ``attempts``.

    A failed row gets a null reply and its last error, and never fails the job. If ``concurrency`` is set,
    the input is repartitioned into that many partitions to cap the number of concurrent calls.
    """

    def process_row(caller, *values):
        yield caller.call(*values)

    schema = "reply string, error string, attempts int"
    create_caller = partial(ModelCaller, load_model, ask, retries)
    return flat_map_rows(
        _repartition_for_concurrency(df, concurrency),
        process_row,
        inputs,
        schema,
        keep,
        create_caller,
        ModelCaller.close,
    )


def call_model_to_files(
    df: DataFrame,
    load_model: ModelLoader,
    ask: Callable[..., str],
    inputs: Sequence[Column | str],
    keep: Sequence[str],
    output_dir: str,
    file_name: Column,
    retries: RetryPolicy = NO_RETRIES,
    concurrency: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Like :func:`call_model`, but write each reply to a file immediately and return its path in ``local_path``.

    With ``resume``, rows whose output file already exists are skipped, so an interrupted job or a lost executor
    doesn't repeat paid calls. This is only correct if the inputs and the model are unchanged.
    """
    output_dir = folders.qualify_path(df.sparkSession, output_dir)
    folders.create(df.sparkSession, output_dir)

    def process_row(caller, name, *values):
        path, error = f"{output_dir}/{name}", None
        if not resume or storage.file_info(path) is None:
            reply, error, _ = caller.call(*values)
            if error is None:
                storage.write_bytes(path, reply)
        yield path if error is None else None, error

    schema = "local_path string, error string"
    create_caller = partial(ModelCaller, load_model, ask, retries)
    return flat_map_rows(
        _repartition_for_concurrency(df, concurrency),
        process_row,
        [file_name, *inputs],
        schema,
        keep,
        create_caller,
        ModelCaller.close,
    )
