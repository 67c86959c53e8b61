"""The library stands alone: every module imports, and none reaches outside the package."""

from __future__ import annotations

import ast
import importlib
import pathlib

import revscope

PACKAGE = pathlib.Path(revscope.__file__).parent


def _modules():
    for path in sorted(PACKAGE.rglob("*.py")):
        parts = path.relative_to(PACKAGE.parent).with_suffix("").parts
        yield ".".join(p for p in parts if p != "__init__") or "revscope", path


def test_every_module_imports():
    for name, _ in _modules():
        importlib.import_module(name)


def imported_modules(path: pathlib.Path) -> set[str]:
    found = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            found |= {a.name for a in node.names}
        elif isinstance(node, ast.ImportFrom):
            found |= {f"{node.module}.{a.name}" for a in node.names}
    return found


def test_imports_stay_inside_the_library_and_its_dependencies():
    allowed = {"revscope", "pyspark", "__future__", "collections", "concurrent", "argparse", "sys",
               "tempfile", "uuid"}
    for name, path in _modules():
        if name.startswith("revscope.llm"):  # has dependencies of its own
            continue
        imported = imported_modules(path)
        roots = {module.split(".")[0] for module in imported}
        assert roots <= allowed, (name, roots - allowed)
        assert not [module for module in imported if module.startswith("revscope.llm")], name
