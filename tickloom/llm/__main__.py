"""Command line: ``python -m tickloom.llm JOB --data FOLDER [--out FOLDER] [--set NAME=VALUE ...]``."""

from tickloom.__main__ import main
from tickloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs.__name__], package="tickloom.llm")
