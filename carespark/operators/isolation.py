"""Run a model in a subprocess of its task, so that hung calls can be killed and crashes are contained.

Threads can't be killed, so a hung call would hold its connection or device indefinitely while new calls
start. The subprocess is forked, which is fast and doesn't require the model to be importable.
"""

from __future__ import annotations

import os
import signal
from collections.abc import Callable
from contextlib import suppress
from multiprocessing import Pipe
from multiprocessing.connection import Connection
from threading import Lock

# If its task is killed, the orphaned subprocess terminates itself this long after the time limit.
_ORPHAN_CHECK_SECONDS = 1.0


class CallFailedError(Exception):
    """Raised when a call throws an exception, crashes or times out. The message gives the cause."""


def format_error(error: BaseException) -> str:
    return str(error) or type(error).__name__


def _serve_requests(
    conn: Connection, load_func: Callable[[], Callable], time_limit: float
) -> None:
    """Load the function in the subprocess and reply to each request with ``(result, error)`` until the parent exits."""
    signal.signal(signal.SIGALRM, signal.SIG_DFL)
    try:
        func = load_func()
    except Exception as error:
        conn.send((None, f"{type(error).__name__}: {error}"))
        return
    conn.send((None, None))
    while True:
        args = conn.recv()
        signal.setitimer(signal.ITIMER_REAL, time_limit + _ORPHAN_CHECK_SECONDS)
        try:
            response = func(*args), None
        except Exception as error:
            response = None, format_error(error)
        signal.setitimer(signal.ITIMER_REAL, 0)
        conn.send(response)


class SubprocessFunction:
    """Runs the function returned by ``load_func`` in a subprocess. Each instance has at most one subprocess."""

    def __init__(self, load_func: Callable[[], Callable], time_limit: float):
        self._load = load_func
        self._time_limit = time_limit
        self._pid: int | None = None
        self._stopping = Lock()

    def start(self) -> None:
        """Load the function if not already loaded. Loading has no time limit and raises RuntimeError on failure."""
        if self._pid is not None:
            return
        self._child, conn_to_parent = Pipe()
        self._pid = os.fork()
        if self._pid == 0:
            try:
                os.setpgid(0, 0)
                self._child.close()
                _serve_requests(conn_to_parent, self._load, self._time_limit)
            finally:
                os._exit(0)
        conn_to_parent.close()
        try:
            self._answer()
        except CallFailedError as error:
            self.stop()
            raise RuntimeError(f"The model could not be loaded: {error}") from None

    def __call__(self, *args):
        """Return the function's result or raise CallFailedError. On timeout, kill the subprocess before raising."""
        self.start()
        with suppress(OSError):
            self._child.send(args)
        if not self._child.poll(self._time_limit):
            self.stop()
            raise CallFailedError("timed out")
        return self._answer()

    def stop(self) -> None:
        """Kill the subprocess and its process group, even if another thread is waiting for a response."""
        with self._stopping:
            if self._pid is None:
                return
            with suppress(ProcessLookupError):
                os.killpg(self._pid, signal.SIGKILL)
            with suppress(ChildProcessError):
                os.waitpid(self._pid, 0)
            self._child.close()
            self._pid = None

    def _answer(self):
        try:
            result, error = self._child.recv()
        except (EOFError, OSError):
            self.stop()
            raise CallFailedError("the model's process ended") from None
        if error is not None:
            raise CallFailedError(error)
        return result
