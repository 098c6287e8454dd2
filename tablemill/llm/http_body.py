"""Decode chunked and compressed HTTP bodies captured by a crawler (RFC 9112)."""

import re
import zlib

MAX_DECOMPRESSED_BYTES = 2**28

_ENCODING_HEADER_PATTERN = re.compile(r"(?im)^(content|transfer)-encoding:(.*)$")
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")

# Servers send "deflate" with or without the zlib wrapper. Try gzip or zlib first, then raw deflate.
_WINDOW_BITS = (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS)


def decode_body(
    headers: str, body: bytes, max_bytes: int = MAX_DECOMPRESSED_BYTES
) -> bytes:
    """Decode the body using the encodings in ``headers``, in reverse order of application.

    Crawlers may store a decoded body with its original headers, or truncate the body. An encoding
    is therefore skipped if it fails to decode, is unknown or decompresses beyond ``max_bytes``.
    """
    fields = sorted(
        _ENCODING_HEADER_PATTERN.findall(headers.lower()),
        key=lambda field: field[0] == "transfer",
    )
    encodings = [
        encoding.strip() for _, value in fields for encoding in value.split(",")
    ]
    for encoding in reversed(encodings):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _decompress(body, max_bytes)
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, position):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : chunk_header.end() + size])
        position = chunk_header.end() + size + len(b"\r\n")
    return body


def _decompress(body: bytes, max_bytes: int) -> bytes:
    for window_bits in _WINDOW_BITS:
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, max_bytes)
        except zlib.error:
            continue
        if decompressor.eof:
            return decompressed
    return body
