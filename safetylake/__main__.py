"""Entry point for ``python -m safetylake``."""

from safetylake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
