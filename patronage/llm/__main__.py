from patronage.cli import main

main(modules=["patronage.llm.jobs"])
