"""Sizes of short texts under zstandard with a given dictionary."""

from __future__ import annotations

import re

import numpy as np
import zstandard

WORD = re.compile(r"[^\W\d_]+")

#: Ends each window and each dictionary: zstandard stores very short inputs as they are and looks for no match in their last bytes.
CARRIER = bytes(range(1, 32)) + bytes(range(128, 160))


class Sizer:
    """Compresses windows against one raw-content dictionary and reports their sizes in bytes."""

    def __init__(self, dictionary: bytes, level: int, window_bytes: int) -> None:
        dictionary += CARRIER
        content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=len(CARRIER) + window_bytes, dict_size=len(dictionary),
            write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        content.precompute_compress(compression_params=settings)
        self._compressor = zstandard.ZstdCompressor(dict_data=content, compression_params=settings)

    def sizes(self, windows: list[bytes]) -> np.ndarray:
        """The compressed size of each window, that of the carrier included."""
        if not windows:
            return np.zeros(0, np.int64)
        packed = self._compressor.multi_compress_to_buffer([w + CARRIER for w in windows], threads=0)
        return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))
