from roadworthy.cli import main

main()
