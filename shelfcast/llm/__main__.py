"""Entry point for the corpus commands, used by ``python -m shelfcast.llm`` and ``spark-submit``."""

from shelfcast.llm.commands import main

if __name__ == "__main__":
    main()
