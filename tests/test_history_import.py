"""Importing zstd-compressed per-user history files."""

import os

import zstandard

from playtrail.sources.dumps import import_history_files


def test_zstd_history_file(spark, scratch_dir):
    # Made-up history rows for the test: time, credit list, release id, recording id.
    lines = [
        "1700000000\ta1,a2\trel-1\trec-1",
        "1700000300\t\t\trec-2",
        "1700000600\ta3\trel-3\t",
    ]
    data = zstandard.ZstdCompressor().compress(("\n".join(lines) + "\n").encode())
    with open(os.path.join(scratch_dir, "42.tsv.zst"), "wb") as fh:
        fh.write(data)
    got = sorted(import_history_files(spark, scratch_dir).collect(), key=lambda r: r.listened_at)
    assert [r.user_id for r in got] == ["42", "42", "42"]
    assert got[0].artist_credit_mbids == ["a1", "a2"] and got[0].release_mbid == "rel-1"
    assert got[1].artist_credit_mbids is None and got[1].release_mbid is None and got[1].recording_mbid == "rec-2"
    assert got[2].recording_mbid is None


def test_every_frame_of_a_compressed_history_is_read(spark, scratch_dir):
    import os

    import zstandard

    # Two made-up listens, each compressed as a frame of its own.
    lines = [f"{1_200_000_000 + k}\ta{k}\tr{k}\tt{k}\n".encode() for k in range(2)]
    with open(os.path.join(scratch_dir, "someone.tsv.zst"), "wb") as f:
        f.write(b"".join(zstandard.ZstdCompressor().compress(x) for x in lines))
    from playtrail.sources.dumps import import_history_files

    assert sorted(r.recording_mbid for r in import_history_files(spark, scratch_dir).collect()) == ["t0", "t1"]
