"""A token shard file format that gives training jobs random access without Spark.

All integers are little-endian. The header holds the magic bytes ``LLDAC001``, then the section
count and each section's byte length as int64. The sections follow, each 8-byte aligned:

1. Document ids (int64).
2. A null mask with one byte per document, set to 1 where the id is null.
3. The offset of each document's first token, followed by the end offset (int64).
4. The remaining sections, which belong to ``AddressableCodes``.
"""

import posixpath
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ledgerloom.llm.addressable_codes import AddressableCodes

MAGIC = b"LLDAC001"


@dataclass(frozen=True)
class TokenShard:
    """Consecutive whole documents, where document ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: AddressableCodes

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at a zero-based index within the shard."""
        return self.tokens.at(np.arange(self.bounds[index], self.bounds[index + 1]))

    def write(self, uri: str) -> int:
        """Write the shard to a hidden temporary file, rename it and return its size in bytes.

        Readers never see a partial file, and a retried task writes identical bytes.
        """
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            *self.tokens.sections(),
        ]
        header = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        filesystem, path = _resolve_filesystem(uri)
        temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(MAGIC)
            for section in (header, *sections):
                stream.write(section.tobytes() + bytes(-section.nbytes % 8))
            size = stream.tell()
        filesystem.move(temp_path, path)
        return size

    @classmethod
    def open(cls, uri: str) -> "TokenShard":
        """Open a shard. Local files are memory-mapped and read lazily; others are read in full."""
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            content = np.frombuffer(source.read_buffer(), np.uint8)
        if content[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} is no token shard")
        header_end = 16 + 8 * int(content[8:16].view("<i8")[0])
        sizes = content[16:header_end].view("<i8")
        offsets = header_end + np.concatenate([[0], np.cumsum(sizes + -sizes % 8)])
        if offsets[-1] != len(content):
            raise ValueError(
                f"{uri} has {len(content)} bytes in place of {offsets[-1]}"
            )
        doc_ids, null_mask, bounds, *code_sections = (
            content[offset : offset + size] for offset, size in zip(offsets, sizes)
        )
        bounds = bounds.view("<i8")
        return cls(
            pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
            bounds,
            AddressableCodes.from_sections(int(bounds[-1]), code_sections),
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
