"""CLI entry point for ``python -m squadledger.llm``."""

from squadledger.llm.cli import discover_corpus_jobs, run_job

if __name__ == "__main__":
    run_job(discover_corpus_jobs())
