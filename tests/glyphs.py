"""Template-matching OCR for scanner overlays, which are rendered in a known bitmap font at maximum intensity."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def _count_ink_in_windows(mask: np.ndarray, height: int, width: int) -> np.ndarray:
    """Count the foreground pixels in every ``height`` x ``width`` sliding window."""
    integral_image = np.pad(mask, (1, 0)).cumsum(0).cumsum(1)
    band_sums = integral_image[height:] - integral_image[:-height]
    return band_sums[:, width:] - band_sums[:, :-width]


def make_glyph_reader(
    font: Mapping[str, np.ndarray],
) -> Callable[[np.ndarray], Iterator[tuple]]:
    """Build a reader for :func:`burned_in.recognise_text` from equally sized glyph bitmaps spaced one pixel apart.

    Only exact glyph matches are detected. For anti-aliased or scaled text, use an OCR engine as the reader instead.
    """
    height, width = next(iter(font.values())).shape
    pitch = width + 1
    letter_by_template = {
        np.pad(glyph.astype(bool), 1).tobytes(): letter
        for letter, glyph in font.items()
    }

    def find_letters(image: np.ndarray) -> dict[tuple[int, int], str]:
        mask = np.pad(image == image.max(), ((1, height), (1, width)))
        inner_counts = _count_ink_in_windows(mask, height, width)[1:-1, 1:-1]
        has_clear_margin = inner_counts == _count_ink_in_windows(
            mask, height + 2, width + 2
        )
        windows = sliding_window_view(mask, (height + 2, width + 2))
        candidates = np.argwhere((inner_counts > 0) & has_clear_margin).tolist()
        return {
            (y, x): letter
            for y, x in candidates
            if (letter := letter_by_template.get(windows[y, x].tobytes()))
        }

    def read_words(image: np.ndarray) -> Iterator[tuple]:
        letters = find_letters(image)
        for top, left in letters:
            if (top, left - pitch) in letters:
                continue
            word = ""
            while letter := letters.get((top, left + len(word) * pitch)):
                word += letter
            yield word, 100.0, left, top, len(word) * pitch - 1, height

    return read_words
