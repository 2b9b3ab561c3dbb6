from ordertide.llm.cli import main

main()
