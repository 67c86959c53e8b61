"""Text preparation uses the library, the standard library and its declared dependencies only."""

from __future__ import annotations

import pathlib
import sys

from revscope import llm
from tests.test_packaging import imported_modules


def test_imports_are_declared():
    allowed = {"revscope", "pyspark", "numpy", "pyarrow", "ahocorasick"} | set(sys.stdlib_module_names)
    for path in pathlib.Path(llm.__file__).parent.glob("*.py"):
        roots = {module.split(".")[0] for module in imported_modules(path)}
        assert roots <= allowed, (path.name, roots - allowed)
