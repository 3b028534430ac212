"""Split images into tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from carespark.operators.imaging.reading import Decoder, read_and_decode
from carespark.sources.files import map_files
from carespark.validation import require_positive

TILE_SCHEMA = "size_x int, size_y int, i int, offset_x int, offset_y int, width int, height int, patch binary"


@dataclass(frozen=True)
class Tiling:
    """Tile size and stride, in columns (x) and rows (y)."""

    size_x: int = 512
    size_y: int = 512
    stride_x: int = 512
    stride_y: int = 512

    def __post_init__(self):
        require_positive(**asdict(self))


def cut_tiles(samples: np.ndarray, tiling: Tiling) -> Iterator[tuple]:
    """Yield a ``TILE_SCHEMA`` row per tile of the first frame, ordered by x and then y. Edge tiles are clipped."""
    frame = samples[0]
    offsets = product(
        range(0, frame.shape[1], tiling.stride_x),
        range(0, frame.shape[0], tiling.stride_y),
    )
    for index, (x, y) in enumerate(offsets):
        tile = frame[y : y + tiling.size_y, x : x + tiling.size_x]
        yield tiling.size_x, tiling.size_y, index, x, y, tile.shape[1], tile.shape[
            0
        ], tile.tobytes()


def image_patches(
    files: DataFrame,
    tilings: Sequence[Tiling] = (Tiling(),),
    tile_fn: Callable[[np.ndarray, Tiling], Iterable[tuple]] = cut_tiles,
    schema: str = TILE_SCHEMA,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return one row per decodable file, tiling and tile. Each file is decoded once for all tilings.

    A custom ``tile_fn`` receives samples shaped (frames, rows, columns, channels) and yields rows matching ``schema``.
    """

    def tile_file(source):
        _, samples = read_and_decode(source, decoder)
        for tiling in tilings if samples is not None else ():
            yield from tile_fn(samples, tiling)

    return map_files(files, tile_file, schema)
