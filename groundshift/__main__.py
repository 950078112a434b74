"""Command-line entry point."""

from groundshift.cli import main

if __name__ == "__main__":
    main()
