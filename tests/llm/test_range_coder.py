import numpy as np
import pytest

from starloom.llm.range_coder import compress, decompress


@pytest.mark.parametrize("n", [0, 1, 2, 2047, 2048, 2049, 30_000])
def test_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50_257, n), np.zeros(n), rng.zipf(1.3, n) % 50_000, np.arange(n) % 7,
                np.tile(rng.integers(0, 2**20, 300), n // 300 + 1)[:n], np.full(n, 2**20 - 1)):
        assert np.array_equal(decompress(compress(ids.astype(np.uint32))), ids.astype(np.uint32))


def test_repeating_ids_shrink_and_damage_is_found():
    ids = np.tile(np.random.default_rng(1).integers(0, 50_000, 100), 400).astype(np.uint32)
    pack = compress(ids)
    assert len(pack.payload) < len(ids) / 3
    broken = bytearray(pack.payload)
    broken[len(broken) // 2] ^= 255
    with pytest.raises((ValueError, IndexError)):
        decompress(pack._replace(payload=bytes(broken)))


def test_each_block_decodes_alone():
    ids = (np.random.default_rng(2).zipf(1.2, 9000) % 50_000).astype(np.uint32)
    pack = compress(ids)
    ends = np.cumsum(pack.sizes)
    for k, (end, size) in enumerate(zip(ends, pack.sizes)):
        part = ids[k * 2048:(k + 1) * 2048]
        alone = pack._replace(n_ids=len(part), sizes=[size], checksums=[pack.checksums[k]], payload=pack.payload[end - size:end])
        assert np.array_equal(decompress(alone), part)


def test_ids_beyond_any_vocabulary_are_refused():
    with pytest.raises(ValueError):
        compress(np.array([2**20], np.uint32))
