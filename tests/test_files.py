"""Bulk moves on a mounted file system skip the Py4J gateway and match Hadoop's results."""

from __future__ import annotations

import pytest

from tickloom.sources.files import FileSystem


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_mounted_moves_bypass_gateway_and_match_hadoop(spark, tmp_path, scheme):
    def move_and_snapshot(dir_name, use_mount):
        base_dir = tmp_path / dir_name
        root = f"{scheme}{base_dir}"
        fs = FileSystem(spark, root)
        for file in (
            "stage/s=a%2F b/h=1/new",
            "stage/s=c/h=2/new",
            "store/s=a%2F b/h=1/old",
        ):
            fs.write_text(f"{root}/{file}", file)
        fs.touch(f"{root}/stage/_SUCCESS")
        setattr(fs, "_path" if use_mount else "_mounted_at", None)
        for _ in range(2):
            fs.move_into(f"{root}/stage", f"{root}/store")
            fs.move_all([(f"{root}/store/s=a%2F b/h=1/old", f"{root}/retired/h=1/old")])
        assert fs.existing([f"{root}/stage/s=c", f"{root}/store/s=c"]) == [
            f"{root}/store/s=c"
        ]
        return {
            p.relative_to(base_dir): p.read_bytes()
            for p in base_dir.rglob("*")
            if p.is_file()
        }

    assert move_and_snapshot("direct", True) == move_and_snapshot("hadoop", False)
