from uuid import uuid4

import pytest


@pytest.fixture
def mount(spark, tmp_path):
    """Mount ``tmp_path`` in ViewFS and return its URI, which only Hadoop can resolve."""
    mount_table = f"t{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
