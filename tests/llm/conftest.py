import os

# Spark's Python workers import the library too, wherever the tests were started.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(x for x in (_ROOT, os.environ.get("PYTHONPATH")) if x)
