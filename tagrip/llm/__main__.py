from tagrip.cli import main
from tagrip.llm import commands, queries

main(modules=(commands, queries))
