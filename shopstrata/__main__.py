from shopstrata.cli import main

main()
