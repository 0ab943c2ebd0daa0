from hardwood.llm.cli import main

main()
