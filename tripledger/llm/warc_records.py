"""Encode and decode WARC 1.1 records and the Zstandard files that contain them.

Each file starts with a skippable frame containing the compression dictionary. Every record is a
separate frame, so it can be read from its offset without decompressing earlier records.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import zstandard

RESPONSE, REVISIT = "response", "revisit"
# Magic number of the skippable dictionary frame, from the IIPC specification.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_RECORD_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the format used by WARC tools."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_target_uri(page_id: int, url: str | None) -> str:
    return quote(url, _URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _build_record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def encode_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    refers_to_url: str | None,
    date: str,
) -> bytes:
    """Encode a response record, or a revisit record without the payload if `refers_to` is set."""
    digest = payload_digest(payload)
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _build_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _build_target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(refers_to, digest, date),
            "WARC-Refers-To-Target-URI": _build_target_uri(refers_to, refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _RECORD_END])


def encode_dictionary_frame(dictionary: bytes) -> bytes:
    """Encode the skippable dictionary frame that starts each file."""
    return struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def _read_record(stream: BinaryIO) -> tuple:
    fields = _read_fields(stream)
    block = io.BytesIO(stream.read(int(fields["Content-Length"])))
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError(f"record {fields['WARC-Record-ID']} is cut short")
    size = int(_read_fields(block)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    refers_to = None
    if fields["WARC-Type"] == REVISIT:
        refers_to = int(fields["Refers-To-Page-ID"])
    elif (len(payload := block.read()), payload_digest(payload)) != (size, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    page = int(fields["Page-ID"]), fields["WARC-Target-URI"]
    return *page, fields["WARC-Type"], size, digest, refers_to, payload


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """Stream a file's records as (page id, URI, type, size, digest, referenced id, payload)."""
    magic, size = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the file does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(file.read(size))
    )
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        yield _read_record(stream)
