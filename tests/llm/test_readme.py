import re
from pathlib import Path

import pytest

import tallyband.llm
from tests.compare import collect_rows


def test_readme_example_produces_english_shards_with_target_mix(
    spark, data_dir, tmp_path
):
    readme = Path(tallyband.llm.__file__).with_name("README.md").read_text()
    namespace = {"spark": spark, "corpus": data_dir, "output": tmp_path}
    exec("".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)), namespace)
    sizes = dict(
        collect_rows(
            namespace["shards"].filter("lang = 'en'").groupBy("source").sum("n_chars")
        )
    )
    assert sizes.keys() == {"src0", "src1"} and sizes["src0"] / sizes[
        "src1"
    ] == pytest.approx(3, rel=0.25)
