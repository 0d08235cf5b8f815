"""Image tables: one image file per row, decoded and transformed in NumPy batches.

Spark has no expression that decodes image bytes held in a column, so the
pixel work runs in ``mapInPandas`` tasks: each task decodes its own batch of
files, and everything around it (filters, joins, ranks, aggregates) stays in
Spark.  The kernels are built by :func:`kernels` so that they travel to the
Python workers by value and need nothing but NumPy and zlib there.

Pixel arrays are row-major ``(y, x, channel)``; decoded images carry raw
bytes plus width, height and channels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# 3 x 3 Sobel kernels: the x-derivative (called horizontal) and the y-derivative (vertical).
SOBEL_HORIZONTAL = [[-1.0, 0.0, 1.0], [-2.0, 0.0, 2.0], [-1.0, 0.0, 1.0]]
SOBEL_VERTICAL = [[-1.0, -2.0, -1.0], [0.0, 0.0, 0.0], [1.0, 2.0, 1.0]]

PIECE = 128  # images whose pixels are held at once


def kernels() -> SimpleNamespace:
    """PNG decoding, bilinear resizing and filtering, as functions closed over nothing but NumPy and zlib."""
    import struct
    import zlib

    signature = b"\x89PNG\r\n\x1a\n"
    header_channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
    depths = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
    # First row and column and the steps between them, for each pass of an interlaced file.
    passes = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]

    def unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
        stride = width * bpp
        if len(raw) != height * (stride + 1):
            raise ValueError("image data has the wrong length")
        rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
        out = np.zeros((height, stride), dtype=np.uint8)
        prev = np.zeros(stride, dtype=np.int64)
        for y in range(height):
            kind = int(rows[y, 0])
            line = rows[y, 1:].astype(np.int64)
            if kind == 0:
                cur = line
            elif kind == 1:
                cur = np.cumsum(line.reshape(width, bpp), axis=0).reshape(-1) % 256
            elif kind == 2:
                cur = (line + prev) % 256
            elif kind in (3, 4):
                cur_l = [0] * stride
                up = prev.tolist()
                src = line.tolist()
                for i in range(stride):
                    left = cur_l[i - bpp] if i >= bpp else 0
                    if kind == 3:
                        cur_l[i] = (src[i] + ((left + up[i]) >> 1)) & 255
                    else:
                        upleft = up[i - bpp] if i >= bpp else 0
                        p = left + up[i] - upleft
                        pa, pb, pc = abs(p - left), abs(p - up[i]), abs(p - upleft)
                        pred = left if pa <= pb and pa <= pc else (up[i] if pb <= pc else upleft)
                        cur_l[i] = (src[i] + pred) & 255
                cur = np.array(cur_l, dtype=np.int64)
            else:
                raise ValueError(f"unknown filter {kind}")
            out[y] = cur.astype(np.uint8)
            prev = cur
        return out

    def samples(raw: bytes, width: int, height: int, channels: int, depth: int, interlaced: bool) -> np.ndarray:
        """Sample values as they are stored, (h, w, c)."""
        out = np.zeros((height, width, channels), dtype=np.uint16)
        bpp, done = max(channels * depth // 8, 1), 0
        for y, x, down, right in passes if interlaced else [(0, 0, 1, 1)]:
            part = out[y::down, x::right]
            h, w = part.shape[:2]
            if not h or not w:
                continue
            stride = -(-w * channels * depth // 8)
            end = done + h * (stride + 1) if interlaced else len(raw)
            rows, done = unfilter(raw[done:end], stride // bpp, h, bpp), end
            if depth == 16:
                rows = rows.view(">u2")
            elif depth < 8:
                rows = np.unpackbits(rows, axis=1).reshape(h, -1, depth) @ (1 << np.arange(depth)[::-1])
            part[:] = rows[:, :w * channels].reshape(h, w, channels)
        if done != len(raw):
            raise ValueError("image data has the wrong length")
        return out

    def decode_png(data: bytes, stored: bool = False) -> tuple[np.ndarray, int]:
        """(pixels as (h, w, c) uint8, header channel count); raises on any damage.

        Samples of other than 8 bits are scaled to the range 0 to 255.  With
        ``stored``, samples and palette numbers stay as they are in the file,
        as class masks need them; values over 255 become 255.
        """
        if data is None or len(data) < 8 or bytes(data[:8]) != signature:
            raise ValueError("not a PNG file")
        data = bytes(data)
        pos, chunks, header, palette, ended = 8, [], None, None, False
        while pos + 12 <= len(data):
            length = int.from_bytes(data[pos:pos + 4], "big")
            kind = data[pos + 4:pos + 8]
            body = data[pos + 8:pos + 8 + length]
            if pos + 12 + length > len(data):
                raise ValueError("truncated chunk")
            if zlib.crc32(kind + body) != int.from_bytes(data[pos + 8 + length:pos + 12 + length], "big"):
                raise ValueError("bad chunk checksum")
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                chunks.append(body)
            elif kind == b"IEND":
                ended = True
                break
            pos += 12 + length
        if header is None or not ended or not chunks:
            raise ValueError("incomplete file")
        width, height, depth, colour, _, _, interlace = header
        if depth not in depths.get(colour, ()) or interlace not in (0, 1):
            raise ValueError("no valid PNG layout")
        bpp = header_channels[colour]
        pixels = samples(zlib.decompress(b"".join(chunks)), width, height, bpp, depth, interlace == 1)
        if stored:
            return np.minimum(pixels, 255).astype(np.uint8), bpp
        if colour == 3:
            if palette is None:
                raise ValueError("palette missing")
            pixels = palette[pixels[:, :, 0]]
            return pixels, 3
        if depth == 16:
            pixels = (pixels.astype(np.uint32) + 128) // 257
        elif depth < 8:
            pixels = pixels * (255 // ((1 << depth) - 1))
        return pixels.astype(np.uint8), bpp

    def rgb(pixels: np.ndarray) -> np.ndarray:
        """Grey to three equal channels; alpha dropped."""
        c = pixels.shape[2]
        if c == 1 or c == 2:
            return np.repeat(pixels[:, :, :1], 3, axis=2)
        return pixels[:, :, :3]

    def resize_bilinear(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
        """Bilinear resampling with half-pixel centres and edge clamping; float64 output."""
        h, w = img.shape[:2]
        src = img.astype(np.float64)
        if (h, w) == (out_h, out_w):
            return src

        def axis(n_in: int, n_out: int):
            pos = (np.arange(n_out) + 0.5) * (n_in / n_out) - 0.5
            pos = np.clip(pos, 0.0, n_in - 1)
            lo = np.floor(pos).astype(int)
            hi = np.minimum(lo + 1, n_in - 1)
            return lo, hi, pos - lo

        y0, y1, fy = axis(h, out_h)
        x0, x1, fx = axis(w, out_w)
        fx = fx[None, :, None]
        top = src[y0][:, x0] * (1 - fx) + src[y0][:, x1] * fx
        bottom = src[y1][:, x0] * (1 - fx) + src[y1][:, x1] * fx
        fy = fy[:, None, None]
        return top * (1 - fy) + bottom * fy

    def correlate_same(plane: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """3 x 3 cross-correlation with zero padding, output the size of the input."""
        padded = np.pad(plane, 1)
        h, w = plane.shape
        out = np.zeros_like(plane, dtype=np.float64)
        for dy in range(3):
            for dx in range(3):
                out += kernel[dy, dx] * padded[dy:dy + h, dx:dx + w]
        return out

    def max_pool2(plane: np.ndarray) -> np.ndarray:
        h, w = plane.shape
        return plane[: h // 2 * 2, : w // 2 * 2].reshape(h // 2, 2, w // 2, 2).max(axis=(1, 3))

    def convolved(img: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Cross-correlation of (h, w, c) with (k, k, c, out), zero padding, the size of the input."""
        k = weights.shape[0]
        padded = np.pad(img, ((k // 2, (k - 1) // 2), (k // 2, (k - 1) // 2), (0, 0)))
        windows = np.lib.stride_tricks.sliding_window_view(padded, (k, k), axis=(0, 1))
        return np.einsum("hwcyx,yxco->hwo", windows, weights, optimize=True)

    def max_pool(img: np.ndarray, size: int) -> np.ndarray:
        """Maxima of size x size windows of (h, w, c); partial windows are dropped."""
        h, w, c = img.shape
        return img[:h // size * size, :w // size * size].reshape(h // size, size, w // size, size, c).max(axis=(1, 3))

    def edge_features(img01: np.ndarray, kernel_list: list) -> np.ndarray:
        """Channel mean, each kernel, ReLU, 2 x 2 max pooling; kernel-major, row-major flattening."""
        grey = img01.mean(axis=2)
        maps = [max_pool2(np.maximum(correlate_same(grey, np.asarray(k, dtype=np.float64)), 0.0)) for k in kernel_list]
        return np.concatenate([m.reshape(-1) for m in maps])

    return SimpleNamespace(decode_png=decode_png, rgb=rgb, resize_bilinear=resize_bilinear,
                           convolved=convolved, max_pool=max_pool, edge_features=edge_features)


def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A few rows at a time: pixels as Python numbers take many times the memory of their file."""
    for pdf in batches:
        for first in range(0, len(pdf), PIECE):
            yield pdf.iloc[first:first + PIECE]


def decode(df: DataFrame, content_col: str, keep: Sequence[str], stored: bool = False) -> DataFrame:
    """Append ``ok, width, height, channels, error`` and the raw ``data`` bytes of each decoded file.

    ``stored`` keeps sample values as they are in the file, for class masks.
    ``ok`` is false (sizes NULL) for empty, truncated or otherwise undecodable files.
    """
    keep = list(keep)
    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1]
    k = kernels()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pieces(batches):
            out = pdf[keep].copy()
            ok, w, h, c, err, data = [], [], [], [], [], []
            for blob in pdf[content_col]:
                try:
                    px, channels = k.decode_png(blob, stored)
                    ok.append(True), h.append(px.shape[0]), w.append(px.shape[1]), c.append(channels)
                    err.append(None), data.append(px.tobytes())
                except Exception as e:  # any failure to decode marks the file bad
                    ok.append(False), h.append(None), w.append(None), c.append(None)
                    err.append(f"{type(e).__name__}: {e}"), data.append(None)
            out["ok"] = ok
            out["width"] = pd.array(w, dtype="Int32")
            out["height"] = pd.array(h, dtype="Int32")
            out["channels"] = pd.array(c, dtype="Int32")
            out["error"] = err
            out["data"] = data
            yield out

    return df.select(*keep, content_col).mapInPandas(
        run, f"{schema}, ok boolean, width int, height int, channels int, error string, data binary"
    )


def map_pixels(df: DataFrame, keep: Sequence[str], fn, out_schema: str, extra: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn(pixels (h, w, c) uint8, row) -> dict`` to decoded rows; ``out_schema`` lists the new columns.

    ``df`` must carry ``data, width, height, channels`` from :func:`decode`.
    ``fn`` may return a list of dicts to emit several rows for one image.
    ``keep`` columns are passed through; ``extra`` columns reach ``fn`` only.
    """
    keep = list(keep)
    extra = [c for c in extra if c not in keep]
    schema = df.select(*keep).schema.simpleString()[len("struct<"):-1]
    out_names = [f.split(" ")[0] for f in out_schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pieces(batches):
            rows = []
            for rec in pdf.to_dict("records"):
                px = np.frombuffer(rec["data"], dtype=np.uint8).reshape(int(rec["height"]), int(rec["width"]), -1)
                result = fn(px, rec)
                for item in result if isinstance(result, list) else [result]:
                    rows.append({**{n: rec[n] for n in keep}, **item})
            yield pd.DataFrame(rows, columns=[*keep, *out_names])

    return df.select(*keep, *extra, "data", "width", "height", "channels").mapInPandas(run, f"{schema}, {out_schema}")
