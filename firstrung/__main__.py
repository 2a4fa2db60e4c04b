"""Entry point for ``python -m firstrung``."""

from firstrung.cli import main

if __name__ == "__main__":
    main()
