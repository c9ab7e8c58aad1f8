"""A stand-in for ``urllib.request.urlopen``: no test opens a connection."""

from __future__ import annotations

import io
import urllib.request


class Web:
    """Answers web requests from ``data``, up to ``limit`` bytes in all."""

    def __init__(self, data: bytes, limit: int, ranges: bool = True):
        self.data, self.limit, self.ranges, self.asked = data, limit, ranges, []

    def __call__(self, request: urllib.request.Request, timeout: int):
        low, high = (request.get_header("Range") or "bytes=0-").removeprefix("bytes=").split("-")
        low, high = (int(low), int(high or len(self.data)) + 1) if self.ranges else (0, len(self.data))
        body = b"" if request.get_method() == "HEAD" else self.data[low:high][:max(self.limit, 0)]
        self.limit -= len(body)
        self.asked.append((request.get_method(), low))
        answer = io.BytesIO(body)
        answer.headers, answer.status = {"Content-Length": str(len(self.data)), "ETag": "v1"}, 206 if self.ranges else 200
        return answer
