from loamflow.cli import main

main()
