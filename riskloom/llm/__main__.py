"""``python -m riskloom.llm <job> <data_dir>`` runs a corpus job."""

from riskloom.cli import find_jobs_in_modules, main
from riskloom.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(queries))
