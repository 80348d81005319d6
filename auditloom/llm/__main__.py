"""Command-line entry point for the corpus jobs: ``python -m auditloom.llm``."""

from auditloom.cli import main
from auditloom.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.quality_ledger,
        jobs.quality_ablations,
        jobs.toxicity_scores,
        jobs.near_duplicate_documents,
        jobs.repeated_bytes,
        jobs.repeated_passages,
        jobs.near_duplicate_vectors,
        jobs.file_licenses,
        jobs.restored_pages,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.training_sequences,
    )
}

if __name__ == "__main__":
    main(jobs=COMMANDS)
