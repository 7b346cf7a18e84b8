"""``python -m fleetloom.llm``, and the file to submit to a cluster."""

from fleetloom.llm.cli import main

if __name__ == "__main__":
    main()
